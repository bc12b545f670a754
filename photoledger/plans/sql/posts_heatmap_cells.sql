-- Heat-map cells of the yearly post count row, coloured against its largest cell.
with src as (
  select 'Posts count' as metric,
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2008 then 1 else 0 end)::BIGINT as "2008",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2009 then 1 else 0 end)::BIGINT as "2009",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2010 then 1 else 0 end)::BIGINT as "2010",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2011 then 1 else 0 end)::BIGINT as "2011",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2012 then 1 else 0 end)::BIGINT as "2012",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2013 then 1 else 0 end)::BIGINT as "2013",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2014 then 1 else 0 end)::BIGINT as "2014",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2015 then 1 else 0 end)::BIGINT as "2015",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2016 then 1 else 0 end)::BIGINT as "2016",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2017 then 1 else 0 end)::BIGINT as "2017",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2018 then 1 else 0 end)::BIGINT as "2018",
         sum(case when year(date_published AT TIME ZONE 'UTC') = 2019 then 1 else 0 end)::BIGINT as "2019"
    from post group by 1
),
cells as (select label::VARCHAR as label, year::INTEGER as year, value::BIGINT as value from (select metric as label, 2008 as year, "2008" as value from src union all select metric as label, 2009 as year, "2009" as value from src union all select metric as label, 2010 as year, "2010" as value from src union all select metric as label, 2011 as year, "2011" as value from src union all select metric as label, 2012 as year, "2012" as value from src union all select metric as label, 2013 as year, "2013" as value from src union all select metric as label, 2014 as year, "2014" as value from src union all select metric as label, 2015 as year, "2015" as value from src union all select metric as label, 2016 as year, "2016" as value from src union all select metric as label, 2017 as year, "2017" as value from src union all select metric as label, 2018 as year, "2018" as value from src union all select metric as label, 2019 as year, "2019" as value from src) u),
peak as (select greatest(coalesce(max(value), 0), 0) as peak from cells)
select label, year, value,
       printf('#30%02x%02x', floor(255 - case when peak > 0 then value / peak * 250 else 0 end)::INTEGER,
              floor(case when peak > 0 then value / peak * 250 else 0 end)::INTEGER) as color
  from cells, peak
