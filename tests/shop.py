"""Test data builders. All names, addresses and malformed documents are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lastro.periods import BAD_EXPORT_DAYS
from lastro.schemas import ENTITIES, FRAUD_CONFIRMATIONS, LANDING_FILES, UPLOAD_EVENTS

_SCHEMAS = {f"bronze_{entity.name}": entity.bronze_schema for entity in ENTITIES}
_SCHEMAS |= {
    "landing_files": LANDING_FILES,
    "upload_events": UPLOAD_EVENTS,
    "fraud_confirmations": FRAUD_CONFIRMATIONS,
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def customer(key: str | None = "C1", **fields) -> dict:
    defaults = {
        "nome": "Ana Lima",
        "email": f"{key}@loja.example".lower(),
        "data_cadastro": date(2024, 1, 15),
    }
    return {"id_cliente": key, **defaults, "carregado_em": at("2025-01-01"), **fields}


def product(key: str | None = "P1", **fields) -> dict:
    defaults = {
        "nome": "Lanterna",
        "categoria": "Viagem",
        "preco": 10.0,
        "quantidade_estoque": 20,
    }
    return {
        "id_produto": key,
        **defaults,
        "criado_em": at("2024-01-01"),
        "carregado_em": at("2025-01-01"),
        **fields,
    }


def sale(key: str | None = "T1", units: int = 1, price: float = 10.0, **fields) -> dict:
    amounts = {
        "quantidade": units,
        "preco_unitario": price,
        "valor_total": round(units * price, 2),
    }
    defaults = {
        "id_cliente": "C1",
        "id_produto": "P1",
        "data_transacao": at("2025-01-01"),
        "status": "completed",
    }
    return {
        "id_transacao": key,
        **amounts,
        **defaults,
        "carregado_em": at("2025-01-02"),
        **fields,
    }


def document(clientes=(), produtos=(), transacoes=()) -> str:
    def drop_load_timestamp(rows) -> list[dict]:
        return [
            {name: value for name, value in row.items() if name != "carregado_em"}
            for row in rows
        ]

    payload = {
        "clientes": drop_load_timestamp(clientes),
        "produtos": drop_load_timestamp(produtos),
        "transacoes": drop_load_timestamp(transacoes),
    }
    return json.dumps(payload, default=lambda value: value.isoformat())


def landing_file(
    file_name: str, content: str | None, received_at: str = "2025-07-01"
) -> dict:
    return {"arquivo": file_name, "recebido_em": at(received_at), "conteudo": content}


def upload_event(
    key: int, file_name: str | None, bucket: str | None = "entrada"
) -> dict:
    return {
        "id_evento": key,
        "bucket": bucket,
        "arquivo": file_name,
        "ocorrido_em": at("2025-07-01"),
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            field.with_nullable(True) for field in to_arrow_schema(_SCHEMAS[table_name])
        ),
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file. Omitted tables are written empty."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), base_dir / f"{name}.parquet"
        )
    return str(base_dir)


def append_table_files(base_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet part file to each given table, simulating an upstream job."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(base_dir)


class _EdgeCaseGenerator:
    """Generates rows from low-cardinality domains so that ties, duplicates and boundary values are frequent."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        month_starts = [
            at(f"{year}-{month:02d}-01")
            for year in (2024, 2025)
            for month in (1, 2, 4, 5, 6)
        ]
        self.days = month_starts + [
            at("2025-04-02"),
            at("2025-04-05"),
            at("2025-05-31"),
            at("2025-07-01"),
        ]
        self.loads = [
            start + timedelta(hours=hours)
            for start in month_starts
            for hours in (0, 24, 72, 73, 720)
        ]

    def pick(self, *choices, odd=(), rate=0.06):
        return self.random.choice(
            odd if odd and self.random.random() < rate else choices
        )

    def text(self, *choices) -> str | None:
        value = self.pick(*choices)
        return self.pick(
            value,
            odd=(None, "", " \t", f"　{value}\n", f"\xa0{value} ", value.upper()),
            rate=0.15,
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Generate a skewed key: about a third of the rows get the first ID."""
        base_key = f"{prefix}{self.pick(self.random.randrange(cardinality), odd=[0], rate=1 / 3)}"
        return self.pick(
            base_key,
            odd=(None, "", base_key.lower(), f" {base_key}", "Ａ", "\U0001f600"),
            rate=0.03,
        )

    def customer(self) -> dict:
        phone_suffix = self.random.randrange(60)
        return customer(
            self.key("C", 45),
            nome=self.text(
                "Ana Lima",
                "Ana Lim",
                "Anna Lyma",
                "João",
                "João",
                "Jo",
                "Zé 😀",
                "Zé",
                "Rui Sá",
            ),
            email=self.text(f"é{self.random.randrange(50)}@loja.example"),
            telefone=self.text(
                f"(11) 9-{phone_suffix}",
                f"119{phone_suffix}",
                f"+55 {phone_suffix}",
                "000-000",
            ),
            endereco=self.text('Rua "A", 1', "{sem número}", "[fundos]\n2", "~3 km"),
            cidade=self.text("São Bento", "Itá"),
            estado=self.text("sp", "SP", "çe"),
            pais=self.text("Brasil"),
            data_cadastro=self.pick(*self.days).date(),
            segmento_cliente=self.text("Ouro", "Prata"),
            carregado_em=self.pick(*self.loads),
        )

    def product(self) -> dict:
        return product(
            self.key("P", 10),
            nome=self.text("Lanterna", "Mapa"),
            categoria=self.text("Viagem", "Ótica", "Oficina"),
            subcategoria=self.text("Malas", "Lentes"),
            preco=self.pick(10.0, 12.5, odd=(0.0, -1.0, None, math.nan)),
            custo=self.pick(4.0, 7.3, None, 0.0, 15.0),
            quantidade_estoque=self.pick(0, 0, 0, 1, 10, 11, 50, 51, odd=(-1, None)),
            fornecedor=self.text("Norte", "Sul"),
            criado_em=self.pick(
                at("2022-12-31 23:59:59.999999"),
                at("2023-01-01"),
                at("1969-12-31 23:00"),
            ),
            carregado_em=self.pick(*self.loads),
        )

    def sale(self) -> dict:
        units = self.pick(1, 1, 2, odd=(40, 3))
        price = self.pick(10.0, 10.0, 19.9, odd=(0.1234, 999.99))
        offset_seconds = self.pick(
            -0.000001, 0, 30, 60, 120.000001, 1790, 1820, 3620, 5420.000001
        )
        row = sale(
            self.key("T", 900),
            units,
            price,
            id_cliente=self.key("C", 50),
            id_produto=self.key("P", 12),
            data_transacao=self.pick(*self.days) + timedelta(seconds=offset_seconds),
            status=self.text(*["completed"] * 5, "pending", "cancelled"),
            metodo_pagamento=self.text("pix", "fatura"),
            carregado_em=self.pick(*self.loads),
        )
        corruptions = [
            {"valor_total": round(row["valor_total"] + delta, 2)}
            for delta in (0.01, -0.01, 0.02)
        ]
        corruptions += [{"quantidade": value} for value in (0, -1, None)]
        amount_columns = ("preco_unitario", "valor_total")
        corruptions += [
            {name: value}
            for name in amount_columns
            for value in (0.0, None, math.nan, math.inf)
        ]
        return row | self.pick({}, odd=corruptions, rate=0.1)

    def table(self, row_factory, num_rows: int) -> list[dict]:
        """Generate rows, then duplicate a sample: unchanged, with another load timestamp, or with one field changed."""
        rows = [row_factory() for _ in range(num_rows)]
        for row in self.random.sample(rows, num_rows // 3):
            field = self.pick("carregado_em", self.pick(*row))
            rows.append(
                row | self.pick({field: row_factory()[field]}, odd=[{}], rate=0.3)
            )
        self.random.shuffle(rows)
        return rows

    def files(self, bronze_tables: list[list[dict]]) -> list[dict]:
        def drop_non_finite(rows: list[dict]) -> list[dict]:
            return [
                row
                for row in rows
                if all(math.isfinite(v) for v in row.values() if isinstance(v, float))
            ]

        def generate_document() -> str:
            specs = zip(
                (self.customer, self.product, self.sale), (2, 1, 8), bronze_tables
            )
            return document(
                *[
                    drop_non_finite(
                        [row_factory() for _ in range(n)] + [self.pick(*existing)]
                    )
                    for row_factory, n, existing in specs
                ]
            )

        arrival_times = (
            "2024-04-01",
            "2025-06-01",
            "2025-07-03",
            "2025-07-31 23:59:59",
            "2025-08-20",
        )
        files = [
            landing_file(
                f"lote [{index}].json", generate_document(), self.pick(*arrival_times)
            )
            for index in range(40)
        ]
        valid_document = files[0]["conteudo"]
        edge_cases = {
            "copia.json": valid_document,
            "lote.JSON": valid_document,
            "notas.txt": "x",
            "sem linhas.json": document(),
            "binario.json": None,
            "em branco.json": "",
            "cortado.json": valid_document[:-9],
            "lista.json": f"[{valid_document}]",
            "sem produtos.json": '{"clientes": [], "transacoes": []}',
            "virgula.json": document(
                transacoes=[sale(valor_total="12,90"), sale(quantidade=2.5)]
            ),
        }
        return files + [
            landing_file(name, content) for name, content in edge_cases.items()
        ]

    def notices(self, files: list[dict]) -> list[dict]:
        file_names = [file["arquivo"] for file in files]
        blank_values = (None, "")
        events = [
            upload_event(
                event_id,
                self.pick(*file_names, odd=(*blank_values, "sumiu.json"), rate=0.15),
                self.pick("entrada", odd=blank_values),
            )
            for event_id in range(70)
        ]
        return self.random.choices(events, k=110)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    bronze_tables = {
        "bronze_clientes": generator.table(generator.customer, 150),
        "bronze_produtos": generator.table(generator.product, 150),
        "bronze_transacoes": generator.table(generator.sale, 1800),
    }
    files = generator.files(list(bronze_tables.values()))
    for rows, day in zip(bronze_tables.values(), BAD_EXPORT_DAYS):
        rows += [row | {"carregado_em": at(f"{day} 23:59:59")} for row in rows[::9]]
    return bronze_tables | {
        "landing_files": files,
        "upload_events": generator.notices(files),
    }
