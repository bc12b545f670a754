-- Pairs of tags used on one post, posts with each and with both, and their overlap.
with rows as (select row_number() over () as r, tags from post),
used as (select distinct r, tag from (select r, unnest(tags) as tag from rows) where tag is not null and tag <> 'p-news'),
uses as (select tag, count(*) as n from used group by tag),
pairs as (
  select a.tag as tag_a, b.tag as tag_b, count(*) as posts
    from used a join used b on a.r = b.r and a.tag < b.tag group by 1, 2)
select tag_a, tag_b, posts, x.n as posts_a, y.n as posts_b, posts / (x.n + y.n - posts) as overlap
  from pairs join uses x on x.tag = tag_a join uses y on y.tag = tag_b
