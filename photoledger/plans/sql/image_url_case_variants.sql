-- Image URLs of one post that differ only in the case of host or extension.
with urls as (
  select distinct post_id, url from (select post_id, url from image union all select post_id, url from older_image)),
split as (
  select *, regexp_extract(url, '^([^:]*://)([^/?#]*)([^?#]*)(.*)$', ['scheme', 'host', 'path', 'rest']) as u from urls),
named as (
  select post_id, url, u.scheme || lower(u.host) ||
         case when regexp_matches(u.path, '\.[^./]*$')
              then regexp_replace(u.path, '\.[^./]*$', '') || lower(regexp_extract(u.path, '\.[^./]*$')) else u.path end || u.rest as group_url
    from split)
select post_id, url, group_url, variants
  from (select *, count(*) over (partition by post_id, group_url) as variants from named) where variants > 1
