-- uses: fire_typed_load
with cells as (
    select floor(4 * longitude)::int as cell_x, floor(4 * latitude)::int as cell_y,
        count(*) as fires, count(*) filter (is_large) as large_fires
    from fire_typed_load
    where latitude notnull
    group by all
), blocks as (
    select c.*, count(*) as w, sum(b.large_fires)::bigint as block_large_fires
    from cells c
    join cells b on b.cell_x between c.cell_x - 1 and c.cell_x + 1
        and b.cell_y between c.cell_y - 1 and c.cell_y + 1
    group by all
)
select blocks.* exclude (w),
    case when s > 0 and w < n
        then (block_large_fires - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) end as z_score,
    coalesce(z_score > 1.96, false) as is_hot
from blocks, (select count(*) as n, avg(large_fires) as m, stddev_pop(large_fires) as s from cells)
