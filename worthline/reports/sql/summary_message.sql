-- uses: daily_summary, summary_record
WITH labels AS (
    SELECT owner_id, source, min(place) AS place, arg_max(icon, place) AS icon
    FROM (
        SELECT owner_id, unnest([1, 2, 3]) AS place, unnest(['🏦', '📈', '🪙']) AS icon, unnest([
            coalesce(bank_label, 'bank-accounts'), coalesce(stock_label, 'stocks'), coalesce(crypto_label, 'crypto')
        ]) AS source
        FROM owner_configs
    )
    GROUP BY ALL
), sections AS (
    SELECT owner_id, 0 AS place, if(total_change < 0, '📉', '💰') AS icon,
           coalesce(total_label, 'total') || ': ' AS title,
           total_today AS amount, total_change AS change, total_yesterday AS before
    FROM summary_record JOIN owner_configs USING (owner_id)
    UNION ALL
    SELECT owner_id, place, icon, source || ':', today_balance, change, yesterday_balance
    FROM daily_summary JOIN labels USING (owner_id, source)
), texts AS (
    SELECT owner_id, place, format(
        E'{} <b>{}</b> €{}{:,}\n{} €{:,} ({}{:.2f}%)\n',
        icon, title, if(amount < 0, '-', ''), round_even(abs(amount), 0)::BIGINT,
        if(change < 0, '🔻', '▲'), round_even(abs(change), 0)::BIGINT, if(change < 0 AND before > 0, '-', '+'),
        if(before > 0, round_even(round(abs(change) * 100) * 10000 / round(before * 100), 0) / 100, 0)
    ) AS text
    FROM sections
)
SELECT owner_id, concat_ws(
    E'\n',
    E'<b>📊 Daily Summary</b>\n',
    replace(string_agg(text, E'\n' ORDER BY place), ',', '.'),
    '🔗 <a href="' || nullif(report_url, '') || '">Open Dashboard</a>'
) AS message
FROM texts JOIN owner_configs USING (owner_id)
WHERE send_summary
GROUP BY owner_id, report_url
