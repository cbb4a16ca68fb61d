WITH m AS (
    SELECT line_id, host,
           regexp_extract(line, '^(\S+) - (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)\s*$',
                          ['ip', 'ru', 't', 'method', 'path', 'protocol', 'status', 'bytes', 'referer', 'ua', 'secs']) AS g
    FROM access_log
    WHERE regexp_matches(line, '^(\S+) - (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)\s*$')
), parsed AS (
    SELECT line_id, host, g.ip AS ip, nullif(g.ru, '-') AS remote_user,
           try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS req_ts,
           g.method AS method, g.path AS path, g.protocol AS protocol, CAST(g.status AS INTEGER) AS status,
           TRY_CAST(nullif(g.bytes, '-') AS BIGINT) AS bytes, nullif(g.referer, '-') AS referer,
           g.ua AS user_agent, CAST(g.secs AS DOUBLE) AS req_seconds
    FROM m
    WHERE try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
), pv AS (
    SELECT * FROM parsed WHERE method = 'GET' AND status IN (200, 304) AND NOT starts_with(path, '/static/')
), ordered AS (
    SELECT *, lag(req_ts) OVER (PARTITION BY ip, user_agent ORDER BY req_ts, line_id) AS prev_ts FROM pv
), flagged AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR req_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip, user_agent ORDER BY req_ts, line_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM ordered
)
, v AS (
    SELECT arg_min(split_part(path, '?', 1), (epoch_us(req_ts), line_id)) AS landing, count(*) AS views
    FROM flagged GROUP BY ip, user_agent, sid
)
SELECT CASE WHEN starts_with(landing, '/static/') THEN '/static/*'
            ELSE regexp_replace(landing, '[0-9]{3,}', '{id}', 'g') END AS landing_route,
       count(*) AS visits, count(*) FILTER (WHERE views = 1) AS bounced_visits,
       count(*) FILTER (WHERE views = 1) / count(*) AS bounce_rate, sum(views) / count(*) AS avg_views
FROM v GROUP BY 1
