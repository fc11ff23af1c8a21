-- Device, login and e-mail engagement of each active user.
SELECT
    user_id,
    count(*) FILTER (is_logged_in) AS is_logged_in_sum,
    count(*) FILTER (is_mobile) AS is_mobile_sum,
    avg(email_opens) AS email_opens_mean,
    coalesce(sum(email_opens), 0)::BIGINT AS email_opens_sum,
    avg(email_clicks) AS email_clicks_mean,
    coalesce(sum(email_clicks), 0)::BIGINT AS email_clicks_sum,
    avg(page_views) AS page_views_mean,
    coalesce(sum(page_views), 0)::BIGINT AS page_views_sum,
    first(device ORDER BY uses DESC, device) AS top_device
FROM (SELECT *, count(device) OVER (PARTITION BY user_id, device) AS uses FROM ($tracked_sessions))
GROUP BY user_id
