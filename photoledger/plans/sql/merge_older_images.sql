-- One row per picture of a post: the stored one with the smallest id, else the older one with the smallest id.
with rows as (
  select *, 0 as older from image union all by name select *, 1 as older from older_image),
split as (
  select *, regexp_extract(url, '^([^:]*://)([^/?#]*)([^?#]*)(.*)$', ['scheme', 'host', 'path', 'rest']) as u from rows),
named as (
  select *, u.scheme || lower(u.host) ||
         case when regexp_matches(u.path, '\.[^./]*$')
              then regexp_replace(u.path, '\.[^./]*$', '') || lower(regexp_extract(u.path, '\.[^./]*$')) else u.path end || u.rest as group_url
    from split)
select id, post_id, url, file_size, width, height, exif_camera_model, exif_focal_length, exif_exposure_time, exif_date_time,
       exif_aperture_value, exif_iso, count(*) over (partition by post_id, group_url) - 1 as merged
  from named qualify row_number() over (partition by post_id, group_url order by older, id) = 1
