-- Photos per camera model per UTC publication year, models with at least 500 photos on known posts,
-- numbered by the earliest capture time over all image rows of the model.
with joined as (
  select i.exif_camera_model, year(p.date_published AT TIME ZONE 'UTC') as y
    from image i join post p on p.id = i.post_id
   where i.exif_camera_model is not null
), m as (
  select exif_camera_model,
       sum(case when y = 2008 then 1 else 0 end)::BIGINT as "2008",
       sum(case when y = 2009 then 1 else 0 end)::BIGINT as "2009",
       sum(case when y = 2010 then 1 else 0 end)::BIGINT as "2010",
       sum(case when y = 2011 then 1 else 0 end)::BIGINT as "2011",
       sum(case when y = 2012 then 1 else 0 end)::BIGINT as "2012",
       sum(case when y = 2013 then 1 else 0 end)::BIGINT as "2013",
       sum(case when y = 2014 then 1 else 0 end)::BIGINT as "2014",
       sum(case when y = 2015 then 1 else 0 end)::BIGINT as "2015",
       sum(case when y = 2016 then 1 else 0 end)::BIGINT as "2016",
       sum(case when y = 2017 then 1 else 0 end)::BIGINT as "2017",
       sum(case when y = 2018 then 1 else 0 end)::BIGINT as "2018",
       sum(case when y = 2019 then 1 else 0 end)::BIGINT as "2019",
         count(*)::BIGINT as total
    from joined group by 1 having count(*) >= 500
), f as (
  select exif_camera_model, min(exif_date_time) as first_seen from image
   where exif_camera_model is not null group by 1
)
select m.*, (row_number() over (order by f.first_seen asc nulls last, m.exif_camera_model))::INTEGER as position
  from m join f using (exif_camera_model)
