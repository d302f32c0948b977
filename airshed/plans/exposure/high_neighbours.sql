-- Every two neighbouring counties that are both high on one date, both ways.
-- uses: county_day_exposure, county_adjacency
select a.record_date, a.stcountyfp, neighbour_stcountyfp
from county_day_exposure a
join county_adjacency using (stcountyfp)
join county_day_exposure b on b.stcountyfp = neighbour_stcountyfp and b.record_date = a.record_date
where a.is_high and b.is_high
