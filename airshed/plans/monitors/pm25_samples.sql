-- The current hourly PM2.5 samples that have a value.
-- uses: hourly_revision_upsert
select *, state_code || county_code as stcountyfp
from hourly_revision_upsert
where parameter_code in ('88101', '88502') and sample_value notnull
