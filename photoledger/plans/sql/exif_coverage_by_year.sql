-- Joined image rows per UTC publication year, and those with a camera, capture time, ISO or any EXIF.
select year(p.date_published AT TIME ZONE 'UTC')::INTEGER as year, count(*)::BIGINT as images,
       count(*) filter (where exif_camera_model is not null)::BIGINT as with_camera,
       count(*) filter (where exif_date_time is not null)::BIGINT as with_capture_time,
       count(*) filter (where exif_iso is not null)::BIGINT as with_iso,
       count(*) filter (where (exif_camera_model is not null or exif_focal_length is not null or exif_exposure_time is not null or exif_date_time is not null or exif_aperture_value is not null or exif_iso is not null))::BIGINT as with_any_exif
  from image i join post p on p.id = i.post_id
 group by 1
