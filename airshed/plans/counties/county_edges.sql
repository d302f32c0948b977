-- Every edge of every ring, from (x1, y1) to (x2, y2).
with rings as (
    select stcountyfp, state, unnest(rings) as ring from county_shapes
), edges as (
    select stcountyfp, state, unnest(ring[:-2]) as tail, unnest(ring[2:]) as head from rings
)
select stcountyfp, state, tail.x as x1, tail.y as y1, head.x as x2, head.y as y2 from edges
