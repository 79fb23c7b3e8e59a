-- Each distinct request with its scores, or with the reason for refusing it.
WITH
requests AS (
    SELECT DISTINCT request_id AS id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM score_requests
),
members AS (
    SELECT requests.id, key, arg_max(member.type, member.id) AS kind, last(member.value ORDER BY member.id) AS given
    FROM requests, json_each(object) AS member
    GROUP BY ALL
),
verdicts AS (
    SELECT
        id,
        CASE
            WHEN object IS NULL THEN 'malformed'
            WHEN count(feature) < 12 THEN 'missing_key'
            WHEN count(key) > 12 THEN 'extra_key'
            WHEN bool_or(kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR regexp_matches(given, '(?i)nan|inf'))
                THEN 'bad_value'
            ELSE 'scored'
        END AS status
    FROM requests LEFT JOIN members USING (id) LEFT JOIN ({{deployed_inputs}}) ON key = feature
    GROUP BY id, object
),
to_score AS (
    PIVOT (FROM members JOIN verdicts USING (id) WHERE status = 'scored') ON key IN ({{scoring_features}})
    USING first(try_cast(given AS DOUBLE))
    GROUP BY id
)
SELECT
    id AS request_id,
    status,
    raw_score AS raw_delinquency_probability,
    score AS calibrated_delinquency_probability,
    model_name,
    artifact_version
FROM verdicts LEFT JOIN ({{deployed_scores}}) USING (id)
