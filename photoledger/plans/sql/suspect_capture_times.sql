-- Image rows of known posts captured after publication or on the factory-default date 2001-01-01.
select i.id, i.post_id, i.exif_date_time, p.date_published,
       case when cast(i.exif_date_time AT TIME ZONE 'UTC' as DATE) = DATE '2001-01-01' then 'default date'
            when i.exif_date_time > p.date_published then 'after publication' end as reason
  from image i join post p on p.id = i.post_id
 where i.exif_date_time is not null
   and (cast(i.exif_date_time AT TIME ZONE 'UTC' as DATE) = DATE '2001-01-01' or i.exif_date_time > p.date_published)
