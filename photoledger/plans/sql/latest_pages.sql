-- The latest fetch of each URL: greatest fetched_at, then a present page over a failed fetch,
-- then the greater page text.
select url, html, fetched_at
  from (select *, row_number() over (partition by url order by fetched_at desc, (html is not null) desc, html desc) as rn
          from crawled_pages)
 where rn = 1
