-- Image rows of known posts with the post's publication date.
select i.id, i.post_id, i.url, i.width, i.height, i.exif_camera_model, i.exif_iso, i.exif_date_time, p.date_published
  from image i join post p on p.id = i.post_id
