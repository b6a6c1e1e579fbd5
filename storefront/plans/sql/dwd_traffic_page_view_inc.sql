-- Page views with province, local time and session ids (DuckDB).
with d as (select max(dt) as day from catalog_lines),
prov as (
  select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
  from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
),
rec as (select distinct * from app_log where page is not null and ts is not null),
v as (
  select common.mid as mid_id, common.ba as brand, common.md as model, common.os as operate_system,
         common.vc as version_code, common.ch as channel, common.is_new as is_new, common.uid as user_id,
         common.ar as ar, page.page_id as page_id, page.last_page_id as last_page_id, page.item as page_item,
         page.item_type as page_item_type, page.source_type as source_type,
         make_timestamp(ts * 1000) + interval 8 hour as lt, ts,
         try_cast(page.during_time as bigint) as during_time
  from rec
),
s as (
  select *, strftime(lt, '%Y-%m-%d') as date_id, strftime(lt, '%Y-%m-%d %H:%M:%S') as view_time,
         max(case when last_page_id is null then ts end) over (
           partition by mid_id, strftime(lt, '%Y-%m-%d') order by ts, page_id
           range between unbounded preceding and current row) as open_ts
  from v
)
select mid_id, brand, model, operate_system, version_code, channel, is_new, user_id,
       prov.province_id, page_id, last_page_id, page_item, page_item_type, source_type, date_id,
       view_time, ts, mid_id || '-' || cast(open_ts as varchar) as session_id, during_time
from s left join prov on prov.area_code = s.ar
