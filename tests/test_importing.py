"""Tests for importing manifest and model files into the definition tables and running the project."""

import pytest

from tablewarden import cli
from tablewarden.jobs.importing import InvalidModelError, import_projects
from tablewarden.sources.inputs import TableFolder
from tablewarden.sources.model_files import ModelTexts
from tests.support import list_commit_files, make_df, normalize_rows

MODEL = r"""
Project shop { name: "shop"
  version: "3"
  Note: 'Table fake { id int }'
}
// Table commented { id int }
Table SHOP.OWNERS as O [headercolor: #336699] {
  ID int [primary key, note: 'The owner\'s id, [not null] // really']
  "full name" "double precision" /* not null */
  note varchar(10) [NOT NULL, default: 'a, pk']
  Note { 'Braces } in a note' }
}
Enum state { open
  closed }
table SHOP.ITEMS
{
  OWNER int [ref: > O.ID, ref: - BANK.PEOPLE.ID]
  LINE int
  PRICE decimal(12, 2) [
    note: '''Two
lines''']
  TAGS text[] [not null]
  indexes {
    PRICE [name: 'pk']
    (OWNER, LINE) [pk]
  }
}
Table returns { item int
  line int }
Ref goes_back: SHOP.ITEMS.(OWNER, LINE) < returns.(item, "line") [delete: cascade]
Ref { returns.item > O.ID }
"""

MANIFEST = """
dbml:
  - {name: shop, schema: SHOP, tag: main, file_path: models/shop.dbml}
defaults_testcases_values: {tst_poids: 2, tst_seuil_borne_superieur: 0.5}
business_validations:
  - validation_id: sign
    validation_name: Prix réel
    targets:
      - {schema: SHOP, table: ITEMS, column: PRICE, rule_sql: "{column} < 0", threshold_max: 1}
      - {schema: SHOP, table: GONE, column: PRICE, rule_sql: "{column} < 0", threshold_min: }
"""


def models(spark, **texts: str) -> ModelTexts:
    return ModelTexts(make_df(spark, "project_name string, text string", texts.items()))


@pytest.fixture
def write_project(tmp_path):
    pytest.importorskip("yaml")

    def write(model: str = MODEL, manifest: str = MANIFEST) -> str:
        (tmp_path / "models").mkdir(exist_ok=True)
        (tmp_path / "models" / "shop.dbml").write_text(model, encoding="utf-8")
        (tmp_path / "manifest.yml").write_text(manifest, encoding="utf-8")
        return str(tmp_path / "manifest.yml")

    return write


def test_parses_model_with_dbml_syntax_inside_notes(spark):
    model_texts = models(spark, shop=MODEL)
    assert model_texts.faults().collect() == []
    assert normalize_rows(model_texts.versions()) == [("shop", "3")]
    owners, items, returns = model_texts.tables().orderBy("position").collect()
    assert (owners.schema_name, owners.table_name, owners.refs) == (
        "SHOP",
        "OWNERS",
        [],
    )
    assert owners.cols == [
        ("ID", "int", True, False, "The owner's id, [not null] // really"),
        ("full name", "double precision", False, False, None),
        ("note", "varchar(10)", False, True, None),
    ]
    assert items.cols == [
        ("OWNER", "int", True, False, None),
        ("LINE", "int", True, False, None),
        ("PRICE", "decimal(12, 2)", False, False, "Two\nlines"),
        ("TAGS", "text[]", False, True, None),
    ]
    assert items.refs == [
        (["OWNER"], "SHOP", "OWNERS", ["ID"]),
        (["OWNER"], "BANK", "PEOPLE", ["ID"]),
    ]
    assert returns.schema_name == "public"
    assert returns.refs == [
        (["item", "line"], "SHOP", "ITEMS", ["OWNER", "LINE"]),
        (["item"], "SHOP", "OWNERS", ["ID"]),
    ]


def test_parses_long_notes_wide_tables_and_crlf_line_endings(spark, as_if_huge):
    note = "é, [x] " * 20_000
    columns = [f"c int [note: '{note}']", *(f"c{n} int" for n in range(2000))]
    lines = ["\ufeffTable s.t {", *columns, "}"]
    [table] = models(spark, wide="\r\n".join(lines)).tables().collect()
    assert len(table.cols) == 2001 and table.cols[0].note == note


def test_reports_all_model_errors(spark):
    # Synthetic test data: truncated or malformed models.
    model_texts = models(
        spark,
        cut="Table t {\n id int",
        typeless="Table t {\n id\n}",
        dangling="Ref: a.id > b.id\nRef: nonsense",
        empty="",
    )
    assert normalize_rows(model_texts.faults()) == [
        ("cut", "id int"),
        ("dangling", "Ref: a.id > b.id"),
        ("dangling", "Ref: nonsense"),
        ("typeless", "id"),
    ]


def test_import_overwrites_only_projects_in_manifest(spark, write_project, tmp_path):
    folder = TableFolder(spark, str(tmp_path / "control"))
    import_projects(
        spark, write_project(manifest=MANIFEST.replace("shop,", "twin,")), folder.path
    )
    assert import_projects(spark, write_project(), folder.path) == ["shop"]
    initial_commits = list_commit_files(tmp_path)
    import_projects(spark, write_project(), folder.path)
    with pytest.raises(InvalidModelError, match="shop: there is no Project block"):
        import_projects(spark, write_project("Table t { id int }"), folder.path)
    assert list_commit_files(tmp_path) == initial_commits

    table_numbers = normalize_rows(
        folder["declared_tables"].select("table_no", "project_name")
    )
    assert table_numbers == list(enumerate(["twin"] * 3 + ["shop"] * 3, 1))
    shop_manifest = folder["manifests"].filter("project_name = 'shop'").first()
    assert shop_manifest[:5] == ("shop", "3", "SHOP", None, "main")
    assert shop_manifest.settings == (None, "2", None, None, "0.5", None, None)
    assert [target[4:] for target in shop_manifest.validations[0].targets] == [
        (None, 1.0, False, True),
        (None, None, True, False),
    ]


# Synthetic test data: truncated, empty or incomplete manifests.
@pytest.mark.parametrize(
    "manifest", ["dbml: [", "", "just text", "dbml: [{name: shop}]"]
)
def test_invalid_manifest_raises_error_with_file_name(
    spark, write_project, tmp_path, manifest
):
    with pytest.raises(ValueError, match="manifest.yml"):
        import_projects(
            spark, write_project(manifest=manifest), str(tmp_path / "control")
        )
    assert not list_commit_files(tmp_path)


def test_import_and_run_end_to_end(spark, write_project, tmp_path, capsys):
    model = """
        Project shop { version: "1" }
        Table SHOP.OWNERS { ID int [pk] }
        Table SHOP.ITEMS { OWNER int [ref: > SHOP.OWNERS.ID]
          PRICE int }"""
    make_df(spark, "id int", [(1,), (2,)]).write.parquet(
        str(tmp_path / "owners.parquet")
    )
    make_df(spark, "owner int, price int", [(1, -5)]).write.parquet(
        str(tmp_path / "items.parquet")
    )
    control_dir = str(tmp_path / "control")
    assert (
        cli.main(["import", str(tmp_path / "none.yml"), "--into", control_dir])
        == cli.EXIT_ERROR
    )
    manifest = MANIFEST.replace(
        "shop, schema: SHOP", "shop, schema: LIVE_7, logical_schema: SHOP"
    )
    assert (
        cli.main(["import", write_project(model, manifest), "--into", control_dir])
        == cli.EXIT_SUCCESS
    )
    assert (
        cli.main(["run", "shop", "--inputs", control_dir, "--tables", str(tmp_path)])
        == cli.EXIT_SUCCESS
    )
    # Three columns lack a comment, and one owner has no items.
    assert "4 OK, 4 KO, 0 NOT_EVALUATED, 0 ERROR" in capsys.readouterr().out
