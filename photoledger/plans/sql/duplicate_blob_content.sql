-- URLs whose latest downloaded bytes (chosen as for image sizes) equal another URL's, grouped by bytes.
with ranked as (
  select url, content,
         row_number() over (partition by url order by fetched_at desc, (content is not null) desc, content desc) as rn
    from image_blobs
), latest as (
  select url, content from ranked where rn = 1 and content is not null and octet_length(content) > 0
), groups as (
  select content, min(url) as group_url, count(*)::BIGINT as group_size from latest group by content having count(*) >= 2
)
select l.url, g.group_url, g.group_size, octet_length(l.content)::BIGINT as file_size
  from latest l join groups g on g.content = l.content
