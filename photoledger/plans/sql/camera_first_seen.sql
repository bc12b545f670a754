-- Earliest capture time and row count per exact camera model text.
select exif_camera_model, min(exif_date_time) as first_seen, count(*)::BIGINT as n_images
  from image where exif_camera_model is not null group by 1
