"""Test tables with edge cases: nulls, duplicates, ties, extreme values and malformed files.

All names, amounts, error pages and corrupted exports here are synthetic.
"""

import csv
import io
import random
import unicodedata
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NEW_YEAR, TABLES

NBSP = "\N{NO-BREAK SPACE}"
BOM = b"\xef\xbb\xbf"

# The last ID is an orphan key: it has data rows but no entry in MUNICIPALITIES.
MUNICIPALITY_IDS = [9001, 9001, 9002, 9003, 9004, 9005, 9999]
MUNICIPALITIES = [
    (9001, "Alfa", "Norte", 8),
    (9002, "Alfa", "Norte", 8),
    (9003, "Beta", "Norte", 3),
    (9004, "Gama", None, 10),
    (9005, "Delta", "Norte", 0),
    (9006, "Sem dados", "Sul", None),
]
MONEY_TEXTS = [
    *(
        "1.234,56",
        "1234,56",
        "1234.56",
        "10,00",
        "10,00",
        "0,00",
        "-3.500,00",
        "(2.000,00)",
        "(-5,00)",
        " (2,00)",
    ),
    *(
        "R$ 10,50",
        "1,234.56",
        "1,234,567.89",
        "1.234.567",
        "\N{MINUS SIGN}5,00",
        "5.",
        ".5",
        "0,005",
        "-0,005",
        "1e3",
    ),
    *(
        "-0,001",
        "-",
        "abc",
        "",
        " ",
        "()",
        "(",
        "1-2",
        "--1",
        f"{NBSP}7,10 ",
        "  7,10",
        "(3,00)\n",
        "٣",
        None,
    ),
    *(
        "9.999.999.999.999.999,99",
        "9.999.999.999.999.999,995",
        "99.999.999.999.999.999,00",
        "0" * 50 + "1,00",
    ),
]
YEAR_CELLS = [
    *(
        "2021",
        "2022",
        "2022",
        "2023",
        "2024",
        "2024",
        "2025",
        "2017",
        " 2024 ",
        "12/2023",
        "2024.0",
        "202456",
        "0000",
    ),
    *("2024 total", "Subtotal 2022", "TOTAL", "n/d", "24", "", None),
]
ENTITIES = [
    *(
        "Fundo de Saúde",
        "FUNDO DE SAÚDE",
        "Fundo de Saude ",
        unicodedata.normalize("NFD", "Fundo de Saúde"),
    ),
    *(
        "Fundo da Saúde",
        "Fundos da Saúdes",
        "Fndo de Ensino",
        "Órgão - Sul",
        'Água; "Luz", 1º',
    ),
    *("a\nb", "AB", "A", "xyz"),
    *(
        "Total",
        f"\ttotal{NBSP}",
        "Total Geral",
        "total_2",
        "étotal",
        "NA",
        "#1",
        "c\\",
        "",
        " ",
        None,
        "Longo " * 90,
    ),
]
LABELS = [
    "Impostos",
    " Impostos ",
    f"Impostos{NBSP}",
    "Renúncia",
    " RESTITUIÇÕES\t",
    'a;"b"\r\nc\r',
    "TOTAL",
    "",
    " ",
    None,
]
CODES = ["11", "11", "7", "07", " 7 ", " ", "123", "total", " Total ", "", None]
AMOUNTS = [
    None,
    *map(
        Decimal,
        (
            "0",
            "0",
            "1.10",
            "1.43",
            "0.04",
            "100",
            "130",
            "-0.01",
            "-70",
            "9999999999999999.99",
        ),
    ),
]

FOLDERS = [
    *(
        "empenhadas",
        "liquidadas",
        "pagas",
        "pagas",
        "Despesas_Pagas",
        "pagas/2020",
        "pagas/BACKUP",
    ),
    *("outros", "Receitas", "empenhadas/receitas", "pagas/_html_debug", "pagas2"),
]
FILE_NAMES = [
    "a_2024",
    "B_2024_v10",
    "a_2023_2024",
    "liquidadas_2022",
    "PAGAS_empenhado",
    "2023-02-30_1850",
    "1999_2021-03-04",
]
YEAR_HEADERS = [
    ["Exercício"],
    ["Exercício"],
    ["ANO"],
    ["Ano base", "exercicio x"],
    ["Fim do exercício"],
    [],
]
ENTITY_HEADERS = [
    ["Entidade"],
    ["Entidade"],
    ["Unidade", "Órgão"],
    [f" Unidade Orçamentária{NBSP}"],
    [],
]
OTHER_HEADERS = [
    *(
        "Empenhado",
        "Valor do Empenho",
        "Liquidado - Orçamento",
        "Liquidado – Restos a pagar",
        "Liquidação RAP",
    ),
    *(
        "Pago - Orçamento",
        "Pago/Orçamento",
        "Pago Orç.",
        "Pago a Pagar",
        "Pagamento",
        "tipo",
        "path",
        "codigo",
        "a`b",
    ),
]
MALFORMED_CONTENTS = [
    *(
        None,
        b"",
        b" ",
        b"\r\n\n",
        BOM,
        b"a;b\n",
        b"a;b\n1;2;3\n",
        b'a;b\n"1;2\n',
        b'a;b\n"1"x;2\n',
        b'a;b\n1"x";2\n',
    ),
    *(
        b"a;A\n1;2\n",
        b"a;\n1;2\n",
        b"\n <HTML>a;b\n1;2",
        b"<!DocType html>",
        b'a\n""\n',
        b"a;b\n;\n \n1",
        b"%PDF-1.4",
    ),
    *(
        BOM + b"a;b\n\xe7;2\n",
        b"a;b\n1\r2;3\r",
        b"x" * 4095 + "é\n1".encode(),
        b"x" * 4095 + b"\xff\n1",
        b"a\n\xc3",
    ),
    *(
        b" " * 2046 + b"<html>",
        b"a,b\n" + b"1,2\n" * 1100 + b"3;;;;;;;;,4\n" * 200,
        b"a;b\n\x00;" + b'"' * 20002,
    ),
]
CONTENT_TYPES = [
    None,
    "text/csv",
    "TEXT/CSV; charset=Latin-1",
    "application/octet-stream",
    "application/pdf",
    "text/plain",
]
PAGE_LINES = [
    *(
        "11 IMPOSTOS 1.000,00 1.100,00 100,00 0,00",
        "Renúncia (50,00) (60,00) 0,00 10,00",
        "7 SERVIÇOS,",
        "TAXAS",
    ),
    *(
        "7 3,00 -2,00",
        " 0,00\t100,00\r",
        "1,00 2,00 3,00 4,00",
        "total 9,00 1.040,00 0,00 0,00",
        "",
        NBSP,
        "12",
    ),
    *(
        "123 Outras 1,00 1,00 1,00 1,00",
        "1º item 1,00 1,00 1,00 1,00",
        "5 Total 1,00 1,00 1,00 1,00",
        "1.23,00",
    ),
    *(
        f"13 -  A{NBSP}B  1,00 2,00 3,00 4,00 5,00",
        "14 X 1,00 12345678901234567,00 0,00 0,00",
        "Totalização 1,00",
    ),
]


def write(source_dir: Path, output_dir: Path) -> None:
    """Copy the tables in `source_dir` to `output_dir`, appending edge-case rows to each."""
    rows_by_table = _generate_edge_case_rows(random.Random(7))
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [
                dict(zip(table.column_names, row, strict=True))
                for row in rows_by_table[name]
            ],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    timestamps = [
        NEW_YEAR + timedelta(microseconds=offset)
        for offset in (0, -1, -1, -1, -(10**13), -(10**13), -(10**14))
    ]
    units = [
        ["Saúde", "Ensino", "saúde", "", None],
        ["Gabinete", None],
        ["U1", "u1", None],
    ]
    years = [2016, 2018, 2019, 2020, 2022, 2023, 2025, 2031]

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, pools)) for _ in range(count)]
        return (
            rows
            + [(*row[:-1], rng.choice(pools[-1])) for row in rows[:20]]
            + rows[20:40]
        )

    def sample_expenses(num_amounts: int) -> list[tuple]:
        return sample_rows(
            500,
            MUNICIPALITY_IDS,
            YEAR_CELLS,
            ENTITIES,
            *units,
            *[MONEY_TEXTS] * num_amounts,
            timestamps,
        )

    files = {}
    for _ in range(700):
        path = f"{rng.choice(FOLDERS)}/{rng.choice(FILE_NAMES)}{rng.choice(['.csv'] * 9 + ['.CSV', '.PDF'])}"
        files[rng.choice(MUNICIPALITY_IDS), rng.choice(["RAW", "PORTAL"]), path] = (
            _generate_expense_export(rng)
        )
    for i, content in enumerate(MALFORMED_CONTENTS):
        files[rng.choice(MUNICIPALITY_IDS), "RAW", f"pagas/z{i}_{2018 + i % 4}.csv"] = (
            content
        )
    for municipality in MUNICIPALITY_IDS:
        for year in range(2017, 2025):
            files[municipality, "RAW", f"receitas/anexo10_prev_arrec_{year}.csv"] = (
                _generate_revenue_file(rng, year)
            )
        for name in (
            "2023-12-31",
            "2023_12-31_v2",
            "1999_2022_12_31",
            "r2021",
            "r2025",
            "r3021",
        ):
            files[
                municipality, rng.choice(["PORTAL"] * 5 + ["RAW"]), f"2020/{name}.pdf"
            ] = b"%PDF-1.4"
    landed = [
        (10**12 + i, *key, rng.choice(CONTENT_TYPES), rng.choice(timestamps), content)
        for i, (key, content) in enumerate(files.items())
    ]
    landed += [
        (-2 - i, 9001, "RAW", f"vazio{i}.pdf", mime, NEW_YEAR, None)
        for i, mime in enumerate(CONTENT_TYPES)
    ]
    report_ids = [row[0] for row in landed if row[3].endswith(".pdf")] + [-1]
    return {
        "municipios": MUNICIPALITIES,
        "entidades": [
            (
                10**6 - i,
                rng.choice(MUNICIPALITY_IDS),
                rng.choice(ENTITIES) or "",
                rng.choice(units[1]),
            )
            for i in range(30)
        ],
        "landed_files": landed,
        "report_pages": [
            (file_id, page, _generate_report_page(rng))
            for file_id in report_ids
            for page in range(rng.randrange(5))
        ],
        "stg_despesas_empenhadas": sample_expenses(4),
        "stg_despesas_liquidadas": sample_expenses(5)[300:],
        "stg_despesas_pagas": sample_expenses(5),
        "stg_receitas": sample_rows(
            900,
            MUNICIPALITY_IDS[2:],
            YEAR_CELLS,
            CODES,
            LABELS,
            LABELS[3:],
            *[MONEY_TEXTS] * 4,
            timestamps,
        ),
        "fato_despesa": sample_rows(
            600,
            MUNICIPALITY_IDS,
            years,
            ENTITIES,
            *units,
            *[AMOUNTS[:-1] * 30 + AMOUNTS] * 3,
        ),
        "fato_receita": sample_rows(
            150, MUNICIPALITY_IDS, years, CODES, LABELS, LABELS[3:], AMOUNTS, AMOUNTS
        ),
    }


def _render_csv(rng: random.Random, rows: list[list], separators: str) -> bytes:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, delimiter=rng.choice(separators), lineterminator="\r\n", quoting=quoting
    ).writerows(rows)
    line_ending = rng.choice(["\r\n", "\n", "\n\n"])
    body = (
        buffer.getvalue()
        .replace("\r\n", line_ending)
        .removesuffix(rng.choice(["", line_ending]))
    )
    return body.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _generate_expense_export(rng: random.Random) -> bytes:
    amount_headers = rng.sample(OTHER_HEADERS, rng.randrange(1, 6)) + rng.choice(
        [["Líquido"]] * 4 + [["VALOR LIQUIDO"], []]
    )
    amount_values = rng.choice([MONEY_TEXTS, MONEY_TEXTS + ["10,00"] * 50, ["10,00"]])
    columns = [
        *((name, YEAR_CELLS) for name in rng.choice(YEAR_HEADERS)),
        *((name, ENTITIES) for name in rng.choice(ENTITY_HEADERS)),
        *((name, amount_values) for name in amount_headers),
    ]
    rng.shuffle(columns)
    rows = [
        [rng.choice(pool) for _, pool in columns][: rng.choice([9] * 9 + [2])]
        for _ in range(rng.randrange(9))
    ]
    return _render_csv(rng, [[name for name, _ in columns], *rows, *rows[:1]], ";;;,")


def _generate_revenue_file(rng: random.Random, year: int) -> bytes:
    years = rng.choice([[str(year), str(year), " 2019 "]] * 5 + [YEAR_CELLS])
    columns = {
        "ano": years,
        "codigo": rng.choice([["11", "7", " 7", "TOTAL"]] * 5 + [CODES]),
        "fonte": LABELS,
    }
    columns |= dict.fromkeys(["especificacao", "subitem"], LABELS)
    columns |= dict.fromkeys(
        ["previsao", "arrecadacao", "para_mais", "para_menos"],
        MONEY_TEXTS + [" -1.005 "] * 9,
    )
    names = rng.sample(list(columns), len(columns) - (rng.random() < 0.2))
    rows = [
        [rng.choice(columns[name]) for name in names] for _ in range(rng.randrange(7))
    ]
    headers = [name.upper() for name in names] if rng.random() < 0.1 else names
    return _render_csv(rng, [headers, *rows], ",,,,,;")


def _generate_report_page(rng: random.Random) -> str | None:
    heading = rng.choice(
        [["Anexo 10", "CÓDIGO ESPECIFICAÇÃO"], ["Página 1 especificacao codigo"]] * 4
        + [["Código"]]
    )
    footer = rng.choice(
        [
            [],
            ["anexo", "10"],
            [f"x ANEXO{NBSP}10"],
            ["Consolidacão GERAL"],
            ["1,00 PAGINA 2"],
        ]
    )
    lines = [
        *heading,
        *rng.choices(PAGE_LINES, k=rng.randrange(12)),
        *footer,
        *rng.choices(PAGE_LINES, k=2),
    ]
    return rng.choice(["\n".join(lines)] * 12 + [heading[-1], "", None])
