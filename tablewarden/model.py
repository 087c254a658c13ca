"""Constants and schemas for the control tables.

The stored codes and column names are in French for compatibility with existing catalogues and
result histories.
"""

# Check outcomes, ordered from best to worst.
OK = "OK"
KO = "KO"
NOT_EVALUATED = "NOT_EVALUATED"
ERROR = "ERROR"
OUTCOMES = (OK, KO, NOT_EVALUATED, ERROR)

# Check kinds, as stored in the control tables.
COMPLETENESS = "completude"
UNIQUENESS = "unicite"
TRACEABILITY = "tracabilite"
INTEGRITY = "integrite"
BUSINESS_RULE = "validation_metier"
OTHER_KIND = "autre"
TECHNICAL_KINDS = (COMPLETENESS, UNIQUENESS, TRACEABILITY, INTEGRITY)

# The tst_type of testcases generated from a model rather than written by hand.
GENERATED = "AUTO_GENERER"

# The table_catalog of the live warehouse tables; other catalogs contain copies.
LIVE_CATALOG = "LIVE"

LOWER_BOUND = "tst_seuil_borne_inferieure"
UPPER_BOUND = "tst_seuil_borne_superieure"

RESULT_KEY = ["res_id_testcase", "res_date_execution"]
RESULT_COLUMNS = [*RESULT_KEY, "res_valeur_mesuree", "res_resultat"]

CONTROL_SCHEMAS = {
    "manifests": """
        project_name string, project_version string, target_schema string,
        repo_url string, repo_tag string,
        settings struct<source_id: string, weight: string, freq: string, low: string,
                        high: string, valid_from: string, valid_until: string>,
        validations array<struct<
            validation_id: string, validation_name: string, description: string, formula: string,
            targets: array<struct<
                schema_name: string, table_name: string, column_name: string, rule_sql: string,
                threshold_min: double, threshold_max: double,
                has_min: boolean, has_max: boolean>>>>,
        logical_schema string
    """,
    "declared_tables": """
        table_no bigint, project_name string, schema_name string, table_name string,
        cols array<struct<column_name: string, data_type: string, is_pk: boolean,
                          not_null: boolean, note: string>>,
        refs array<struct<child_cols: array<string>, parent_schema: string,
                          parent_table: string, parent_cols: array<string>>>
    """,
    "warehouse_columns": """
        table_catalog string, table_schema string, table_name string, column_name string,
        ordinal_position int, data_type string, is_nullable string, column_comment string
    """,
    "metric_catalog": """
        met_idf string, met_nom_metrique string, met_type string, met_description string,
        met_formule_calcul string, met_date_mise_a_jour timestamp_ntz
    """,
    "schema_versions": """
        dbv_idf bigint, dbv_projet_name string, dbv_projet_version string, dbv_repo_url string,
        dbv_repo_tag string, dbv_schema_cible string, dbv_date_creation timestamp_ntz
    """,
    "testcases": """
        tst_idf string, tst_nom_test string, tst_source_cible_id bigint, tst_table_cible string,
        tst_champ_cible string, tst_idf_metrique string, tst_type string, tst_description string,
        tst_poids double, tst_seuil_borne_inferieure double, tst_seuil_borne_superieure double,
        tst_freq string, tst_date_mise_a_jour timestamp_ntz, tst_date_creation date,
        tst_valide_de date, tst_valide_jusqua date, tst_id_dbml_version bigint
    """,
    "result_history": """
        res_id_testcase string, res_date_execution timestamp_ntz, res_valeur_mesuree double,
        res_resultat string
    """,
    "scan_reports": "report_id bigint, received_at timestamp_ntz, body string",
    "project_files": "folder_id bigint, manifest_text string, model_text string",
}
