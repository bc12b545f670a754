-- Joined image rows per (start of UTC publication year, size label).
select date_trunc('year', p.date_published AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' as year_start,
       coalesce(cast(greatest(i.width, i.height) as VARCHAR), '') || ' x ' || coalesce(cast(least(i.width, i.height) as VARCHAR), '') as image_size,
       count(*)::BIGINT as count
  from image i join post p on p.id = i.post_id
 group by 1, 2
