"""Analysis requests: parsing their JSON parameters into typed, validated filter settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.parsing import WHOLE_NUMBER_PATTERN, parse_id_list, parse_log_date, split_text_list
from clicklens.schemas import SESSION_TASK_TYPE

# The optional keys of a task's JSON parameter object. Every value is read as
# text: numbers (such as an age given as 20) arrive as their JSON text.
PARAM_KEYS = [
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "sex",
    "professionals",
    "cities",
    "keywords",
    "categoryIds",
]
PARAM_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PARAM_KEYS])

TASK_PARAM_COLUMNS = [
    "start_date",
    "end_date",
    "start_age",
    "end_age",
    "sex",
    "professionals",
    "cities",
    "keywords",
    "category_ids",
]

TASK_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("start_age", T.IntegerType()),
        T.StructField("end_age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("professionals", T.ArrayType(T.StringType())),
        T.StructField("cities", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("category_ids", T.ArrayType(T.LongType())),
    ]
)


def _whole_number(c: Column) -> Column:
    text = F.trim(c)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def load_session_tasks(tasks: DataFrame) -> DataFrame:
    """One typed row per request.

    ``valid`` is true when task_param is a JSON object (single quotes are
    accepted); for null or broken text every parameter is null. Unknown keys
    are ignored. Ages are whole numbers given as text or numbers; text lists
    drop empty items and keep the rest exactly; category ids drop items that
    are not whole numbers. A parameter with nothing usable left is null,
    which switches its filter off.
    """
    # Alone, Spark's parser stops after the first object; inside an array any text after it is an error or a second item.
    alone = F.json_array_length(F.concat(F.lit("["), "task_param", F.lit("]"))) == 1
    valid = F.json_object_keys("task_param").isNotNull() & F.coalesce(alone, F.lit(False))
    p = F.from_json("task_param", PARAM_SCHEMA)
    category_ids = parse_id_list(p["categoryIds"])
    params = {
        "start_date": parse_log_date(p["startDate"]),
        "end_date": parse_log_date(p["endDate"]),
        "start_age": _whole_number(p["startAge"]),
        "end_age": _whole_number(p["endAge"]),
        "sex": F.nullif(p["sex"], F.lit("")),
        "professionals": split_text_list(p["professionals"]),
        "cities": split_text_list(p["cities"]),
        "keywords": split_text_list(p["keywords"]),
        "category_ids": F.when(F.size(category_ids) > 0, category_ids),
    }
    return tasks.select(
        "task_id",
        "task_type",
        valid.alias("valid"),
        *[F.when(valid, expr).alias(name) for name, expr in params.items()],
    )


def runnable_tasks(typed_tasks: DataFrame) -> DataFrame:
    """Session-analysis requests whose parameters are usable."""
    return typed_tasks.where((F.col("task_type") == SESSION_TASK_TYPE) & F.col("valid"))


@dataclass(frozen=True)
class TaskParams:
    """The filter settings of one request; None switches a filter off."""

    task_id: int
    task_type: str | None = SESSION_TASK_TYPE
    valid: bool = True
    start_date: date | None = None
    end_date: date | None = None
    start_age: int | None = None
    end_age: int | None = None
    sex: str | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None

    @classmethod
    def from_row(cls, row) -> "TaskParams":
        d = row.asDict()

        def tup(v):
            return tuple(v) if v is not None else None

        return cls(
            task_id=d["task_id"],
            task_type=d["task_type"],
            valid=bool(d["valid"]),
            start_date=d["start_date"],
            end_date=d["end_date"],
            start_age=d["start_age"],
            end_age=d["end_age"],
            sex=d["sex"],
            professionals=tup(d["professionals"]),
            cities=tup(d["cities"]),
            keywords=tup(d["keywords"]),
            category_ids=tup(d["category_ids"]),
        )

    def as_row(self) -> tuple:
        def lst(v):
            return list(v) if v is not None else None

        return (
            self.task_id,
            self.task_type,
            self.valid,
            self.start_date,
            self.end_date,
            self.start_age,
            self.end_age,
            self.sex,
            lst(self.professionals),
            lst(self.cities),
            lst(self.keywords),
            lst(self.category_ids),
        )


def params_frame(spark: SparkSession, tasks: list[TaskParams]) -> DataFrame:
    """A small frame of task parameters, one row per task, for joining on task_id."""
    return spark.createDataFrame([t.as_row() for t in tasks], TASK_PARAMS_SCHEMA)


def get_task(typed_tasks: DataFrame, task_id: int) -> TaskParams:
    """The parameters of one request; an unknown id or an unusable parameter object is an error.

    This is the one row the jobs bring to the driver: the filters become
    literals that Catalyst folds and pushes into the scans.
    """
    rows = typed_tasks.where(F.col("task_id") == F.lit(task_id)).limit(2).collect()
    if not rows:
        raise KeyError(f"unknown task_id {task_id}")
    task = TaskParams.from_row(rows[0])
    if not task.valid:
        raise ValueError(f"task {task_id} has no usable parameter object")
    return task


def collect_runnable_tasks(typed_tasks: DataFrame) -> list[TaskParams]:
    """Parameters of every runnable session-analysis request, ordered by task id.

    The request table is a small operational table (a row per analysis
    request, independent of traffic volume), so its rows come to the driver.
    """
    rows = runnable_tasks(typed_tasks).orderBy("task_id").collect()
    return [TaskParams.from_row(r) for r in rows]


def latest_runnable_task_id(raw_tasks: DataFrame) -> int:
    """The most recently created runnable request (by create_time, ties by the larger id)."""
    runnable = runnable_tasks(load_session_tasks(raw_tasks)).select("task_id")
    latest = raw_tasks.join(runnable, "task_id", "left_semi").orderBy(F.col("create_time").desc(), F.col("task_id").desc())
    rows = latest.select("task_id").limit(1).collect()
    if not rows:
        raise KeyError("no runnable session-analysis task")
    return rows[0]["task_id"]
