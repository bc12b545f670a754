-- Photos per exif_aperture_value text per UTC publication year (at least 100 photos on known posts),
-- numbered by value of the fraction, other texts last; ties by text.
with joined as (
  select i.exif_aperture_value, year(p.date_published AT TIME ZONE 'UTC') as y
    from image i join post p on p.id = i.post_id
   where i.exif_aperture_value is not null
), m as (
  select exif_aperture_value,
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
    from joined group by 1 having count(*) >= 100
)
select m.*, (row_number() over (order by case when regexp_full_match(exif_aperture_value, '[0-9]+(/[0-9]+)?') and coalesce(try_cast(split_part(exif_aperture_value, '/', 2) as DOUBLE), 1) <> 0 then 0 else 1 end, case when regexp_full_match(exif_aperture_value, '[0-9]+(/[0-9]+)?') and coalesce(try_cast(split_part(exif_aperture_value, '/', 2) as DOUBLE), 1) <> 0 then try_cast(split_part(exif_aperture_value, '/', 1) as DOUBLE) / coalesce(try_cast(split_part(exif_aperture_value, '/', 2) as DOUBLE), 1) end asc nulls last, exif_aperture_value))::INTEGER as position from m
