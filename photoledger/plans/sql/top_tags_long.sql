-- Every kept top-5 tag (ties included) with every kept year: count and rank where kept, else 0 and NULL.
with uses as (
  select unnest(tags) as tag, strftime(date_published AT TIME ZONE 'UTC', '%Y') as year from post
), counts as (
  select tag, year, count(*)::BIGINT as count from uses
   where tag is not null and tag <> 'p-news' group by 1, 2
), ranked as (
  select *, (rank() over (partition by year order by count desc))::INTEGER as rank from counts
), kept as (select * from ranked where rank <= 5)
select t.tag, y.year, coalesce(k.count, 0)::BIGINT as tags_count, k.rank
  from (select distinct tag from kept) t cross join (select distinct year from kept) y
  left join kept k on k.tag = t.tag and k.year is not distinct from y.year
