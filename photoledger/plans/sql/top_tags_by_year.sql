-- Every tag ever in a year's top five (ties included), with its uses in the years where it ranked.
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
)
select * from top
