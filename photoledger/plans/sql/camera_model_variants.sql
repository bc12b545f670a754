-- Camera model texts that differ only in case or surrounding white space, with their image counts.
with per_text as (
  select exif_camera_model, count(*)::BIGINT as n_images, lower(trim(exif_camera_model)) as model_key
    from image where exif_camera_model is not null group by 1
)
select model_key, exif_camera_model, n_images from per_text
 where model_key in (select model_key from per_text group by 1 having count(*) >= 2)
