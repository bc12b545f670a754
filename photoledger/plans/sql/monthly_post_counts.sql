-- Posts and their image rows per UTC publication (year, month); undated posts form a NULL row.
with per_post as (select post_id, count(*) as n from image group by 1)
select year(p.date_published AT TIME ZONE 'UTC')::INTEGER as year, month(p.date_published AT TIME ZONE 'UTC')::INTEGER as month,
       count(*)::BIGINT as posts, coalesce(sum(n), 0)::BIGINT as images
  from post p left join per_post i on i.post_id = p.id
 group by 1, 2
