-- Heat-map cells of the camera report, coloured against its largest year cell.
with src as (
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
),
cells as (select label::VARCHAR as label, year::INTEGER as year, value::BIGINT as value from (select exif_camera_model as label, 2008 as year, "2008" as value from src union all select exif_camera_model as label, 2009 as year, "2009" as value from src union all select exif_camera_model as label, 2010 as year, "2010" as value from src union all select exif_camera_model as label, 2011 as year, "2011" as value from src union all select exif_camera_model as label, 2012 as year, "2012" as value from src union all select exif_camera_model as label, 2013 as year, "2013" as value from src union all select exif_camera_model as label, 2014 as year, "2014" as value from src union all select exif_camera_model as label, 2015 as year, "2015" as value from src union all select exif_camera_model as label, 2016 as year, "2016" as value from src union all select exif_camera_model as label, 2017 as year, "2017" as value from src union all select exif_camera_model as label, 2018 as year, "2018" as value from src union all select exif_camera_model as label, 2019 as year, "2019" as value from src) u),
peak as (select greatest(coalesce(max(value), 0), 0) as peak from cells)
select label, year, value,
       printf('#30%02x%02x', floor(255 - case when peak > 0 then value / peak * 250 else 0 end)::INTEGER,
              floor(case when peak > 0 then value / peak * 250 else 0 end)::INTEGER) as color
  from cells, peak
