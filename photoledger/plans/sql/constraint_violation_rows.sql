-- Offending rows of the stored tables, one per (rule, table, id).
with bad as (
  select 'post_id_null' as rule, 'post' as source_table, id from post where id is null
  union all select 'post_id_duplicate', 'post', id from post where id in (select id from post where id is not null group by id having count(*) > 1)
  union all select 'post_url_null', 'post', id from post where url is null
  union all select 'post_url_duplicate', 'post', id from post where url in (select url from post where url is not null group by url having count(*) > 1)
  union all select 'image_id_null', 'image', id from image where id is null
  union all select 'image_id_duplicate', 'image', id from image where id in (select id from image where id is not null group by id having count(*) > 1)
  union all select 'image_post_id_null', 'image', id from image where post_id is null
  union all select 'image_url_null', 'image', id from image where url is null
  union all select 'image_pair_duplicate', 'image', id from image i where exists (
      select 1 from (select post_id, url from image where post_id is not null and url is not null group by 1, 2 having count(*) > 1) d
       where d.post_id = i.post_id and d.url = i.url)
  union all select 'image_orphan', 'image', id from image where post_id is not null and post_id not in (select id from post where id is not null)
)
select distinct rule, source_table, id::BIGINT as id from bad
