-- Tag uses per (tag, year text), news marker and NULL tags excluded, ranked within the year.
with uses as (
  select unnest(tags) as tag, strftime(date_published AT TIME ZONE 'UTC', '%Y') as year from post
), counts as (
  select tag, year, count(*)::BIGINT as count from uses
   where tag is not null and tag <> 'p-news' group by 1, 2
), ranked as (
  select *, (rank() over (partition by year order by count desc))::INTEGER as rank from counts
)
select tag, year, count, rank from ranked
