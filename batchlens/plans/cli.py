"""Command-line entry: run any named job over a folder of tables.

    python -m batchlens <job> --tables DIR [--output DIR] [--master URL] [name=value ...]

``--tables`` is the folder holding the ``<table>.parquet`` inputs; ``--output`` is the new folder
the job writes (jobs without a text layout print a sample instead). Further ``name=value``
arguments become the job's keyword parameters; integers are converted, ``a,b`` becomes a list, and
``1:a,2:b`` numbered texts. Folders of written lines and rejects, and their counts, are told on stderr.
``python -m batchlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans import cooccurrence_jobs, graph_jobs, matrix_jobs, relation_jobs, \
    sketch_jobs, text_jobs
from batchlens.session import build_session, fresh_dir
from batchlens.streaming import corpus_streams, incremental

MODULES = (text_jobs, cooccurrence_jobs, relation_jobs, graph_jobs, matrix_jobs, sketch_jobs,
           corpus_streams, incremental)


def jobs() -> dict:
    """Every job function of the plans, by name: functions whose first parameters are
    ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str, declared: inspect.Parameter):
    """``text`` as the type that the job's parameter declares; text where it declares none."""
    kind = str(declared.annotation)
    if "dict" in kind:
        return {int(number): value for number, value in (item.split(":", 1) for item in text.split(","))}
    if "list" in kind:
        items = [t for t in text.split(",") if t != ""]
        return [int(t) for t in items] if "int" in kind else items
    if "bool" in kind:
        return text.lower() == "true"
    for name, convert in (("int", int), ("float", float)):
        if name in kind and "str" not in kind:
            return convert(text)
    return text


def run_job(spark: SparkSession, job: str, tables: str, output: str | None = None,
            params: dict | None = None) -> DataFrame:
    """Run one job by name; ``output`` is passed to jobs that write their own layout.

    The result of any other job is written there as a Parquet table.
    """
    registry = jobs()
    if job not in registry:
        raise ValueError(f"unknown job {job!r}; known jobs: {', '.join(sorted(registry))}")
    fn = registry[job]
    accepted = inspect.signature(fn).parameters
    kwargs = dict(params or {})
    unknown = [k for k in kwargs if k not in accepted]
    if unknown:
        raise ValueError(f"job {job} has no parameter(s) {unknown}")
    kwargs = {k: _value(v, accepted[k]) if isinstance(v, str) else v for k, v in kwargs.items()}
    if output:
        for name in ("output", "workdir", "target", "location"):
            if name in accepted:
                kwargs[name] = output
                return fn(spark, tables, **kwargs)
        fn(spark, tables, **kwargs).write.parquet(output)
        return spark.read.parquet(output)
    return fn(spark, tables, **kwargs)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    parser.add_argument("--tables")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_intermixed_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return 0
    if not args.tables:
        parser.error("--tables is required")
    params = {}
    for p in args.params:
        if "=" not in p:
            parser.error(f"parameter {p!r} is not name=value")
        k, v = p.split("=", 1)
        params[k] = v
    logging.basicConfig(format="%(message)s")
    logging.getLogger("batchlens").setLevel(logging.INFO)
    session = spark or build_session(master=args.master)
    result = run_job(session, args.job, args.tables, args.output, params)
    if not args.output:
        result.show(20, truncate=80)
    return 0


# Jobs run by command_line_entry, each with the folder it writes: one per input family.
ENTRY_JOBS = ("word_count_job", "selection_job", "graph_build_job", "matrix_multiply_job")


def command_line_entry(spark: SparkSession, root: str) -> DataFrame:
    """Run a corpus, a relation, a wiki and a matrix job through the command-line entry.

    Each job writes its own new folder; the result is every written line with its job name,
    ``job, line``, read back from those folders.
    """
    outputs = []
    for job in ENTRY_JOBS:
        out = fresh_dir(spark, f"cli-{job}")
        main([job, "--tables", root, "--output", out], spark=spark)
        outputs.append((job, out))
    frames = [spark.read.option("lineSep", "\n").text(out if job != "graph_build_job"
                                                      else f"{out}/Data0")
              .select(F.lit(job).alias("job"), F.col("value").alias("line"))
              for job, out in outputs]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


if __name__ == "__main__":
    sys.exit(main())
