-- uses: county_rollups
select * exclude (cadence, early_rows),
    case early_rows when 0 then 'inserted' when rec_count then 'unchanged' else 'updated' end
        as change_kind,
    early_rows as previous_rec_count
from county_rollups
where cadence = 'daily'
