-- Image files and bytes per publication year of their first post, and bytes so far.
with files as (
  select i.url, year(min(p.date_published)) as year, coalesce(max(i.file_size), 0) as size
    from image i join post p on p.id = i.post_id group by i.url),
years as (select year, count(*) as files, sum(size)::BIGINT as bytes from files group by year)
select year::INT, files, bytes, (sum(bytes) over (order by year asc nulls last rows unbounded preceding))::BIGINT as total_bytes
  from years
