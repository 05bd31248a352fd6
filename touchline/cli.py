"""Football scouting jobs on Spark. Each command prints its result, or writes it with --save."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.clusters import ClusterStore, find_similar_players
from touchline.jobs.forecast import export_scores, run_forecast
from touchline.jobs.ingest import RosterStore, load_roster_files
from touchline.jobs.promotion import ForestRegistry
from touchline.jobs.scores import ForestStore, ScoreStore
from touchline.operators.cohorts import labelled_seasons
from touchline.operators.potential import look_up_potential
from touchline.operators.requests import PlayerIds
from touchline.operators.roster import current_roster, apply_roster_updates
from touchline.operators.similarity import TOP_COUNT, most_similar
from touchline.plans.catalog import named_queries
from touchline.schema import CURRENT_EDITION, SNAPSHOT_KEY, TRAINING_EDITION
from touchline.session import build_session
from touchline.sources.csv_export import read_export
from touchline.sources.folders import new_run_path
from touchline.sources.players import read_players
from touchline.sources.tables import read_tables, stream_table
from touchline.streaming.estimates import RunningBacktest
from touchline.streaming.files import FileIngest, watch_folder
from touchline.streaming.requests import (
    PotentialAnswers,
    RequestCounts,
    SimilarityAnswers,
)
from touchline.streaming.updates import (
    LevelChanges,
    RosterUpsert,
    TemplateSizes,
    UpdateScoring,
)

# Maps each streaming job name to (job class, streaming source table, static tables).
STREAMS = {
    "potential-answers": (
        PotentialAnswers,
        "scout_requests",
        ["players", "scout_estimates"],
    ),
    "similarity-answers": (SimilarityAnswers, "scout_requests", ["players"]),
    "request-counts": (RequestCounts, "scout_requests", ["players"]),
    "roster-upsert": (RosterUpsert, "player_updates", []),
    "update-scoring": (UpdateScoring, "player_updates", ["players"]),
    "template-sizes": (TemplateSizes, "player_updates", ["style_templates"]),
    "level-changes": (LevelChanges, "player_updates", []),
    "backtest": (RunningBacktest, "scout_estimates", ["players"]),
}

# A command's parameters become its CLI options; those without a default are required.
OPTIONS = {
    "files": {
        "help": "a roster CSV file, folder or glob, or a .parquet table of their lines"
    },
    "players": {
        "help": "the roster: a .parquet table, the store of 'load', or CSV files"
    },
    "updates": {"help": "a Parquet table of roster changes"},
    "estimates": {"help": "a Parquet table of player_id, fifa_version and estimate"},
    "scores": {"help": "a CSV export of scored profiles"},
    "data": {"help": "a folder of <table>.parquet tables"},
    "inbox": {"help": "the folder in which roster CSV files arrive"},
    "output": {"help": "a folder that does not exist yet"},
    "store": {"help": "the folder in which the job keeps its tables from run to run"},
    "player_id": {"type": int, "help": "the player to ask about"},
    "id_table": {
        "help": "instead of one player, a Parquet table with a column player_id"
    },
    "edition": {"type": int, "help": "the edition to work on (default: %(default)s)"},
    "count": {"type": int, "help": "how many players to list (default: %(default)s)"},
    "next_level": {
        "action": "store_true",
        "help": "learn the next level, not the present one",
    },
    "single_file": {"action": "store_true", "help": "write the CSV export as one file"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def load(spark, files, store):
    """Load roster CSV files into a typed table, quarantining invalid lines."""
    return load_roster_files(spark, files, store)


def merge(spark, players, updates, store):
    """Upsert changes into the stored roster, initialising it from the published one if needed."""
    roster_store = RosterStore(spark, store)
    roster_store.initialise(read_players(spark, players))
    roster_store.merge(spark.read.parquet(updates))
    return roster_store.roster.read()


def forecast(
    spark, files, output, edition=TRAINING_EDITION, next_level=False, single_file=False
):
    """Train on an edition of CSV files, evaluate, and export the next edition with scores."""
    options = {
        "edition": edition,
        "learn_next_level": next_level,
        "single_file": single_file,
    }
    return run_forecast(spark, files, output, **options).scores


def export(
    spark, players, estimates, output, edition=CURRENT_EDITION, single_file=False
):
    """Export an edition's profiles with the given scores as CSV."""
    inputs = read_players(spark, players), spark.read.parquet(estimates)
    return export_scores(*inputs, output, edition=edition, single_file=single_file)


def lookup(spark, scores=None, store=None, player_id=None, id_table=None):
    """Say whether players have potential, from an export or from the store of 'refresh-scores'."""
    ids = _resolve_player_ids(spark, player_id, id_table)
    if (scores is None) == (store is None):
        raise ValueError("Give either --scores or --store.")
    if store:
        return ScoreStore(spark, store).look_up(ids)
    return look_up_potential(read_export(spark, scores), ids)


def train(spark, players, store, edition=TRAINING_EDITION):
    """Train and save a random forest, unless one is already stored, and list its nodes."""
    return (
        ForestStore(spark, store)
        .train(read_players(spark, players), edition)
        .nodes(spark)
    )


def score(spark, players, store):
    """Score every row of a roster with a saved random forest, without training."""
    scored_df = ForestStore(spark, store).load().score(read_players(spark, players))
    return scored_df.select(*SNAPSHOT_KEY, "prediction").distinct()


def refresh_scores(spark, players, updates, store):
    """Refresh stored scores incrementally, rescoring only players affected by the updates."""
    players_df = read_players(spark, players)
    score_store = ScoreStore(spark, store)
    score_store.initialise(players_df, current_roster(players_df))
    return score_store.refresh(
        apply_roster_updates(players_df, spark.read.parquet(updates))
    )


def retrain(spark, players, store, edition=TRAINING_EDITION):
    """Train a next-league-level model on an edition and promote it if it beats the incumbent."""
    seasons = labelled_seasons(read_players(spark, players))
    return ForestRegistry(spark, store).retrain(seasons, edition)


def cluster(spark, players, store, edition=CURRENT_EDITION):
    """Fit and store style clusters for each position. Rerun to resume after an interruption."""
    cluster_store = ClusterStore(spark, store)
    cluster_store.fit(current_roster(read_players(spark, players), edition))
    return cluster_store.assignments.read().drop("vector")


def refresh_clusters(spark, players, updates, store):
    """Refresh stored clusters after roster updates, without refitting."""
    players_df = read_players(spark, players)
    cluster_store = ClusterStore(spark, store)
    return cluster_store.refresh(
        apply_roster_updates(players_df, spark.read.parquet(updates))
    )


def similar(
    spark,
    players=None,
    store=None,
    player_id=None,
    id_table=None,
    edition=CURRENT_EDITION,
):
    """List the players in each given player's style cluster, using stored clusters or a new fit."""
    ids = _resolve_player_ids(spark, player_id, id_table)
    if store:
        return ClusterStore(spark, store).look_up(ids)
    if players is None:
        raise ValueError("Give either --players or --store.")
    roster = current_roster(read_players(spark, players), edition)
    return find_similar_players(roster, ids, new_run_path(spark, "similar-players"))


def top_similar(spark, players, player_id=None, id_table=None, count=TOP_COUNT):
    """Rank each given player's nearest neighbours by playing style."""
    ids = _resolve_player_ids(spark, player_id, id_table)
    return most_similar(read_players(spark, players), ids, count).orderBy(
        "target_id", "rank"
    )


def watch(spark, inbox, store, interval=None):
    """Watch a folder and ingest each new roster CSV file exactly once."""
    job = FileIngest(spark, store)
    job.start(watch_folder(spark, inbox), interval).awaitTermination()
    return job.result()


def stream(spark, job, data, store, interval=None):
    """Run a streaming job over a table in a data folder, resuming from its last checkpoint."""
    job_class, source_table, static_tables = STREAMS[job]
    streaming_job = job_class(spark, store, *read_tables(spark, data, *static_tables))
    streaming_job.start(
        stream_table(spark, data, source_table), interval
    ).awaitTermination()
    return streaming_job.result()


def query(spark, name, data):
    """Run a named query over a data folder."""
    return named_queries()[name](spark, data)


COMMANDS: Sequence[Callable[..., DataFrame]] = (
    load,
    merge,
    forecast,
    export,
    lookup,
    train,
    score,
    refresh_scores,
    retrain,
    cluster,
    refresh_clusters,
    similar,
    top_similar,
    watch,
    stream,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        result = command(build_session(f"touchline {command.__name__}"), **options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"touchline: {exc}") from exc
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            is_required = param.default is param.empty
            kwargs = {"required": True} if is_required else {"default": param.default}
            subparser.add_argument(
                f"--{_to_kebab_case(param.name)}", **OPTIONS[param.name], **kwargs
            )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print (default: 50)"
        )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _resolve_player_ids(
    spark: SparkSession, player_id: int | None, id_table: str | None
) -> PlayerIds:
    if (player_id is None) == (id_table is None):
        raise ValueError("Give either --player-id or --id-table.")
    return player_id if id_table is None else spark.read.parquet(id_table)
