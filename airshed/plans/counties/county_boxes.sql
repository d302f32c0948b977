-- Each county's bounding box and its middle.
-- uses: county_edges
select stcountyfp, min(x1) as west, max(x1) as east, min(y1) as south, max(y1) as north,
    (south + north) / 2 as latitude, (west + east) / 2 as longitude
from county_edges
group by stcountyfp
