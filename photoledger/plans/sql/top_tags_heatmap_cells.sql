-- Heat-map cells of the yearly top-tag table, coloured against the table's largest cell.
with uses as (
  select unnest(tags) as tag, strftime(date_published AT TIME ZONE 'UTC', '%Y') as year from post
), counts as (
  select tag, year, count(*)::BIGINT as count from uses
   where tag is not null and tag <> 'p-news' group by 1, 2
), ranked as (
  select *, (rank() over (partition by year order by count desc))::INTEGER as rank from counts
), kept as (select * from ranked where rank <= 5), top as (
  select tag,
         sum(case when year = '2008' then count else 0 end)::BIGINT as "2008",
         sum(case when year = '2009' then count else 0 end)::BIGINT as "2009",
         sum(case when year = '2010' then count else 0 end)::BIGINT as "2010",
         sum(case when year = '2011' then count else 0 end)::BIGINT as "2011",
         sum(case when year = '2012' then count else 0 end)::BIGINT as "2012",
         sum(case when year = '2013' then count else 0 end)::BIGINT as "2013",
         sum(case when year = '2014' then count else 0 end)::BIGINT as "2014",
         sum(case when year = '2015' then count else 0 end)::BIGINT as "2015",
         sum(case when year = '2016' then count else 0 end)::BIGINT as "2016",
         sum(case when year = '2017' then count else 0 end)::BIGINT as "2017",
         sum(case when year = '2018' then count else 0 end)::BIGINT as "2018",
         sum(case when year = '2019' then count else 0 end)::BIGINT as "2019"
    from kept group by tag
), src as (select * from top),
cells as (select label::VARCHAR as label, year::INTEGER as year, value::BIGINT as value from (select tag as label, 2008 as year, "2008" as value from src union all select tag as label, 2009 as year, "2009" as value from src union all select tag as label, 2010 as year, "2010" as value from src union all select tag as label, 2011 as year, "2011" as value from src union all select tag as label, 2012 as year, "2012" as value from src union all select tag as label, 2013 as year, "2013" as value from src union all select tag as label, 2014 as year, "2014" as value from src union all select tag as label, 2015 as year, "2015" as value from src union all select tag as label, 2016 as year, "2016" as value from src union all select tag as label, 2017 as year, "2017" as value from src union all select tag as label, 2018 as year, "2018" as value from src union all select tag as label, 2019 as year, "2019" as value from src) u),
peak as (select greatest(coalesce(max(value), 0), 0) as peak from cells)
select label, year, value,
       printf('#30%02x%02x', floor(255 - case when peak > 0 then value / peak * 250 else 0 end)::INTEGER,
              floor(case when peak > 0 then value / peak * 250 else 0 end)::INTEGER) as color
  from cells, peak
