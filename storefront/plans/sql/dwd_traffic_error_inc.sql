-- Logged errors with page or start context; actions and displays stay nested (DuckDB).
with d as (select max(dt) as day from catalog_lines),
prov as (
  select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
  from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
),
rec as (select distinct * from app_log where err is not null and ts is not null)
select common.mid as mid_id, common.uid as user_id, prov.province_id, common.ch as channel,
       page.page_id as page_id, page.item as page_item, page.item_type as page_item_type,
       try_cast(page.during_time as bigint) as during_time, start.entry as entry, start.loading_time as loading_time,
       start.open_ad_id as open_ad_id, start.open_ad_ms as open_ad_ms, start.open_ad_skip_ms as open_ad_skip_ms,
       actions, displays, strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id, strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as error_time,
       err.error_code as error_code, err.msg as error_msg
from rec left join prov on prov.area_code = rec.common.ar
