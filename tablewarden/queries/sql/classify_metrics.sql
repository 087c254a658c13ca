WITH cleaned AS (
    SELECT met_idf,
           lower(coalesce(met_nom_metrique, '')) AS name,
           upper(trim(coalesce(met_type, ''), :white_space)) AS code
    FROM metric_catalog
)
SELECT met_idf,
       CASE WHEN contains(name, 'compl') OR code = 'EXH' THEN 'completude'
            WHEN contains(name, 'unic') OR code IN ('UNI', 'UNQ') THEN 'unicite'
            WHEN contains(name, 'traç') OR code = 'TRA' THEN 'tracabilite'
            WHEN contains(name, 'intégr') OR contains(name, 'integr')
                 OR code IN ('INT', 'FK', 'REF') THEN 'integrite'
            WHEN contains(name, 'validation')
                 OR code IN ('VAL', 'VAL_METIER', 'VAL_FORMAT') THEN 'validation_metier'
            ELSE 'autre' END AS kind,
       kind NOT IN ('validation_metier', 'autre')
           AND met_idf = min(met_idf) OVER (PARTITION BY kind) AS is_default
FROM cleaned
