-- Image URLs stored under two or more distinct posts.
select url, count(distinct post_id)::BIGINT as n_posts, count(*)::BIGINT as n_rows
  from image group by url having count(distinct post_id) >= 2
