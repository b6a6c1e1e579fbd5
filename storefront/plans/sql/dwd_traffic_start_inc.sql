-- App starts with device, province and splash-ad timings (DuckDB).
with d as (select max(dt) as day from catalog_lines),
prov as (
  select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
  from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
),
rec as (select distinct * from app_log where start is not null and ts is not null)
select common.mid as mid_id, common.ba as brand, common.md as model, common.os as operate_system,
       common.vc as version_code, common.ch as channel, common.is_new as is_new, common.uid as user_id,
       prov.province_id, start.entry as entry, start.open_ad_id as open_ad_id,
       strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id, strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as start_time,
       start.loading_time as loading_time_ms, start.open_ad_ms as open_ad_ms, start.open_ad_skip_ms as open_ad_skip_ms
from rec left join prov on prov.area_code = rec.common.ar
