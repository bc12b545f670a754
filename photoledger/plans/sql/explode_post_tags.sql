-- One row per tag element of each post, with its 0-based position and the UTC publication year as text.
select id as post_id, (generate_subscripts(tags, 1) - 1)::INTEGER as pos, unnest(tags) as tag,
       strftime(date_published AT TIME ZONE 'UTC', '%Y') as year
  from post
