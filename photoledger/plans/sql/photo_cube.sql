-- Photos, files and posts for every subset of year, camera, ISO and image size.
with photos as (
  select year(p.date_published)::int as year, i.exif_camera_model, i.exif_iso, i.url, i.post_id,
         coalesce(greatest(i.width, i.height)::text, '') || ' x ' || coalesce(least(i.width, i.height)::text, '') as image_size
    from image i join post p on p.id = i.post_id)
select concat_ws(',', case when grouping(year) = 0 then 'year' end, case when grouping(exif_camera_model) = 0 then 'exif_camera_model' end,
                 case when grouping(exif_iso) = 0 then 'exif_iso' end, case when grouping(image_size) = 0 then 'image_size' end) as dims,
       year, exif_camera_model, exif_iso, image_size, count(*) as photos, count(distinct url) as files, count(distinct post_id) as posts
  from photos group by cube (year, exif_camera_model, exif_iso, image_size)
