SELECT pieces[1] AS code, min(pieces[2]) AS label
FROM (SELECT string_split(request_text, ' - ') AS pieces FROM trade_records WHERE request_text IS NOT NULL)
GROUP BY code
