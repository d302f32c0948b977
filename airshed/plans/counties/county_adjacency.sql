-- uses: county_edges
with segments as (
    select distinct stcountyfp, state,
        least([y1, x1], [y2, x2]) as a, greatest([y1, x1], [y2, x2]) as b
    from county_edges
    where [y1, x1] != [y2, x2]
)
select own.stcountyfp, other.stcountyfp as neighbour_stcountyfp,
    sum(2 * 6371 * asin(least(1, sqrt(
        sin(radians(b[1] - a[1]) / 2) ** 2
        + cos(radians(a[1])) * cos(radians(b[1]))
        * sin(radians(b[2] - a[2]) / 2) ** 2)))) as border_km,
    own.state = other.state as same_state
from segments own
join segments other using (a, b)
where own.stcountyfp != other.stcountyfp
group by all
