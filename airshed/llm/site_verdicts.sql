with sites(verdict, host, path) as (
    values ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
urls as (
    select page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, urls.host, urls.path, sites.host || sites.path as rule, verdict
from urls left join sites
    on ends_with('.' || urls.host, '.' || sites.host) and starts_with(urls.path, sites.path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1
