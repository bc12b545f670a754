-- Photos per camera model per UTC capture year, over all image rows, models with at least 500 rows.
with m as (
  select exif_camera_model,
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2008 then 1 else 0 end)::BIGINT as "2008",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2009 then 1 else 0 end)::BIGINT as "2009",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2010 then 1 else 0 end)::BIGINT as "2010",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2011 then 1 else 0 end)::BIGINT as "2011",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2012 then 1 else 0 end)::BIGINT as "2012",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2013 then 1 else 0 end)::BIGINT as "2013",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2014 then 1 else 0 end)::BIGINT as "2014",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2015 then 1 else 0 end)::BIGINT as "2015",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2016 then 1 else 0 end)::BIGINT as "2016",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2017 then 1 else 0 end)::BIGINT as "2017",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2018 then 1 else 0 end)::BIGINT as "2018",
       sum(case when year(exif_date_time AT TIME ZONE 'UTC') = 2019 then 1 else 0 end)::BIGINT as "2019",
         count(*)::BIGINT as total, min(exif_date_time) as first_seen
    from image where exif_camera_model is not null group by 1 having count(*) >= 500
)
select * exclude (first_seen), (row_number() over (order by first_seen asc nulls last, exif_camera_model))::INTEGER as position from m
