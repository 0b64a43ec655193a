"""Bronze storage: three append-only tables, an audit log, a quarantine table and load announcements."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.bronze.documents import (
    COUNT_COLUMNS,
    LOADED,
    REJECTED,
    extract_bronze_rows,
    judge,
)
from lastro.functions.dates import timestamp_from_micros
from lastro.functions.numbers import total
from lastro.operators.iteration import step
from lastro.operators.joins import semi_join
from lastro.schemas import (
    BIGINT,
    ENTITIES,
    INT,
    TEXT,
    TIMESTAMP,
    Entity,
    optional,
    schema_of,
)
from lastro.session import map_concurrently
from lastro.sources.catalog import folder_sql
from lastro.sources.files import is_same_path
from lastro.sources.stores import BatchLog, batch_name
from lastro.sources.tables import (
    resolve_bronze_path,
    bronze_path,
    load_promoted_columns,
    read_bronze,
)

log = logging.getLogger(__name__)

_COUNT_FIELDS = dict.fromkeys([*COUNT_COLUMNS, "linhas_carregadas"], BIGINT)
AUDIT_SCHEMA = schema_of(
    arquivo=TEXT, recebido_em=TIMESTAMP, status=TEXT, motivo=TEXT, **_COUNT_FIELDS
)
QUARANTINE_SCHEMA = schema_of(
    arquivo=TEXT, recebido_em=TIMESTAMP, motivo=TEXT, conteudo=TEXT
)
ANNOUNCEMENTS_SCHEMA = schema_of(arquivo=TEXT, **_COUNT_FIELDS)

_PROVENANCE_FIELDS = [optional("arquivo"), optional("posicao", INT)]

# Writer names, used as batch name prefixes. Each stream has its own writer name.
_HISTORY = "historico"
_BATCH_RUN = "carga"
_TRIAGE = "triagem"

# A re-upload under the same name is treated as a new file.
FILE_KEY_COLUMNS = ["arquivo", "recebido_em"]


class RejectedFilesError(RuntimeError):
    """Raised when a file fails validation in strict mode."""


def filter_new_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the landing files whose key (name and upload time) is not in ``processed``.

    Keys are compared first, so the content of older files is neither read nor shuffled.
    """
    unmatched = files.select(FILE_KEY_COLUMNS).join(
        processed, FILE_KEY_COLUMNS, "left_anti"
    )
    new_keys, earliest = step(unmatched, micros=F.min(F.unix_micros("recebido_em")))
    return semi_join(
        files.filter(F.col("recebido_em") >= timestamp_from_micros(earliest["micros"])),
        new_keys,
        FILE_KEY_COLUMNS,
    )


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one batch: the number of rows appended and its audit records, one per file."""

    batch: str
    rows: int
    audit: DataFrame


@dataclass(frozen=True)
class BronzeStore:
    spark: SparkSession
    location: str

    def table(self, entity: Entity) -> BatchLog:
        """Return the entity's table, which has the declared columns plus each row's source file and position."""
        schema = StructType(
            [
                *_PROVENANCE_FIELDS,
                *load_promoted_columns(self.spark, self.location, entity).bronze_schema,
            ]
        )
        return BatchLog(self.spark, bronze_path(self.location, entity), schema)

    @property
    def audit(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.location}/auditoria", AUDIT_SCHEMA)

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.location}/quarentena", QUARANTINE_SCHEMA)

    @property
    def announcements(self) -> BatchLog:
        """One record per file that loaded rows. The Silver job reads this table as a stream."""
        return BatchLog(self.spark, f"{self.location}/anuncios", ANNOUNCEMENTS_SCHEMA)

    def create(self) -> None:
        """Create any missing tables, empty and with their declared schemas."""
        map_concurrently(
            self.spark, lambda entity: self.table(entity).create(), ENTITIES
        )

    def sql(self) -> dict[str, str]:
        """Map each of the three table names to a query that selects its declared columns."""
        return {
            entity.name: f"SELECT {', '.join(entity.bronze_schema.names)}"
            f" FROM {folder_sql(self.spark, self.table(entity).path)}"
            for entity in ENTITIES
        }

    def import_history(
        self, source: str, entities: Sequence[Entity] = ENTITIES
    ) -> None:
        """Bootstrap the store from the Bronze tables at ``source``, skipping tables already imported."""

        def import_table(entity: Entity) -> None:
            table = self.table(entity)
            table.finish_amendment()
            is_same_table = is_same_path(
                self.spark, resolve_bronze_path(self.spark, source, entity), table.path
            )
            if not is_same_table and not table.batches_written(_HISTORY):
                null_provenance = {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in _PROVENANCE_FIELDS
                }
                history = read_bronze(
                    self.spark,
                    source,
                    load_promoted_columns(self.spark, self.location, entity),
                )
                table.write(
                    batch_name(_HISTORY, 0), history.withColumns(null_provenance)
                )

        map_concurrently(self.spark, import_table, entities)

    def progress(self, entity: Entity) -> dict[str, int]:
        """Return the number of committed batches per writer for the entity's table."""
        return self.audit.progress() | {
            _HISTORY: self.table(entity).batches_written(_HISTORY)
        }

    def batches_with_rows(
        self, since: dict[str, int], until: dict[str, int]
    ) -> list[str]:
        """List the history imports and non-empty batches between two ``progress`` snapshots."""
        batches = [
            batch_name(writer, n)
            for writer, count in until.items()
            for n in range(since.get(writer, 0), count)
        ]
        return [
            batch
            for batch in batches
            if batch.startswith(_HISTORY) or self.announcements.has_batch(batch)
        ]

    def judge(self, files: DataFrame) -> DataFrame:
        """Validate the files, including this store's promoted columns in the parsed rows."""
        return judge(
            files,
            declared=[
                load_promoted_columns(self.spark, self.location, entity)
                for entity in ENTITIES
            ],
        )

    def load(self, files: DataFrame, strict: bool = False) -> LoadResult:
        """Load the landing files that are not yet in the audit log as the next batch.

        The audit log is written last. A run that fails before then leaves no audit records, so the
        next run reuses the batch name and overwrites any partial output.
        """
        batch = self.audit.next_batch(_BATCH_RUN)
        if self.audit.exists():
            files = filter_new_files(files, self.audit.read(without=batch))
        return self.store(self.judge(files), batch, strict)

    def load_streamed(self, files: DataFrame, batch: str) -> LoadResult:
        """Load a micro-batch. The stream tracks its own files, so only those processed by other jobs are skipped."""
        if other_batches := [
            f"{writer}-*"
            for writer in self.audit.progress()
            if not batch.startswith(f"{writer}-")
        ]:
            files = filter_new_files(files, self.audit.read_batch(*other_batches))
        return self.store(self.judge(files), batch)

    def store(
        self, documents: DataFrame, batch: str, strict: bool = False
    ) -> LoadResult:
        """Write validated documents as the given batch. If ``strict``, any rejected file fails the whole batch."""
        documents = documents.persist()
        try:
            is_rejected = F.col("status") == REJECTED
            counts = documents.agg(
                F.count("*"), F.count_if(is_rejected), total("linhas_carregadas")
            )
            file_count, rejected_count, row_count = counts.first()
            level = logging.WARNING if rejected_count else logging.INFO
            log.log(
                level,
                "Batch %s: %d files, %d of them rejected, %d rows",
                batch,
                file_count,
                rejected_count,
                row_count,
            )
            rejected = documents.filter(is_rejected)
            if rejected_count and self.quarantine.batches_written(_TRIAGE):
                rejected = filter_new_files(
                    rejected, self.quarantine.read_batch(f"{_TRIAGE}-*")
                )
            if rejected_count and strict:
                self.quarantine.write(batch, rejected)
                self._refuse(documents.filter(is_rejected))
            writes = [
                (self.table(entity), extract_bronze_rows(documents, entity))
                for entity in ENTITIES
            ]
            writes.append((self.quarantine, rejected))
            map_concurrently(
                self.spark, lambda write: write[0].write(batch, write[1]), writes
            )
            if row_count:
                self.announcements.write(
                    batch, documents.filter(F.col("status") == LOADED)
                )
            return LoadResult(batch, row_count, self.audit.write(batch, documents))
        finally:
            documents.unpersist()

    def set_aside(self, files: DataFrame, strict: bool = False) -> DataFrame:
        """Quarantine new invalid files and return all invalid input files. If ``strict``, raise if there are any."""
        batch = self.quarantine.next_batch(_TRIAGE)
        is_first_run = not self.quarantine.exists()
        candidates = (
            files
            if is_first_run
            else filter_new_files(files, self.quarantine.read(without=batch))
        )
        rejected = self.quarantine.write(
            batch, judge(candidates).filter(F.col("status") == REJECTED)
        )
        if not is_first_run:
            rejected = semi_join(
                self.quarantine.read(), files, FILE_KEY_COLUMNS
            ).dropDuplicates(FILE_KEY_COLUMNS)
        if strict:
            self._refuse(rejected)
        return rejected

    def _refuse(self, rejected: DataFrame) -> None:
        if example := rejected.select("arquivo", "motivo").first():
            raise RejectedFilesError(
                f"{example.arquivo}: {example.motivo}; see {self.quarantine.path} for all"
            )
