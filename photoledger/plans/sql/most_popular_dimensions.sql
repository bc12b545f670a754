-- Most common size label per UTC publication year (NULL year included), ties by label.
with data as (
  select date_trunc('year', p.date_published AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' as date_published,
         coalesce(cast(greatest(i.width, i.height) as VARCHAR), '') || ' x ' || coalesce(cast(least(i.width, i.height) as VARCHAR), '') as image_size,
         count(*)::BIGINT as count
    from image i join post p on p.id = i.post_id
   group by 1, 2
), ranked as (
  select *, (row_number() over (partition by date_published order by count desc, image_size))::INTEGER as row_number from data
)
select * from ranked where row_number = 1
