-- Orientation-free size label of every image row: long side, ' x ', short side; NULL sides skipped.
select id,
       coalesce(cast(greatest(width, height) as VARCHAR), '') || ' x ' || coalesce(cast(least(width, height) as VARCHAR), '') as image_size
  from image
