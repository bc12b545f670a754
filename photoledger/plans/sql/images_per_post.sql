-- Per post row: its image rows, their distinct URLs, and rows with any EXIF field.
with per_post as (
  select post_id, count(*) as n_images, count(distinct url) as n_urls,
         count(*) filter (where (exif_camera_model is not null or exif_focal_length is not null or exif_exposure_time is not null or exif_date_time is not null or exif_aperture_value is not null or exif_iso is not null)) as n_with_exif
    from image group by 1
)
select p.id, p.url, coalesce(n_images, 0)::BIGINT as n_images, coalesce(n_urls, 0)::BIGINT as n_urls,
       coalesce(n_with_exif, 0)::BIGINT as n_with_exif
  from post p left join per_post i on i.post_id = p.id
