-- The county days from a large fire's start through a week later.
-- uses: county_fires
select distinct stcountyfp, start_date + lag::int as record_date
from county_fires, range(8) lags(lag)
where start_date notnull
