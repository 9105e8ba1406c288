"""Movie platform and shop jobs over the given tables, each ``(spark, data_dir)``.

The platform tables are ``users``, ``profiles``, ``contract_types``,
``contracts``, ``movies``, ``movie_views`` and ``ratings``; the shop
collections are ``shop_customers``, ``shop_products`` and ``shop_orders``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import cascades, integrity, platform, profiling, shop
from tierline.operators.changes import row_changes
from tierline.operators.graph import connected_components, star_edges
from tierline.operators.recommendations import recommend_movies
from tierline.operators.rating_model import holdout_flag, rmse, train_bias_model
from tierline.sources.documents import read_documents, write_documents
from tierline.sources.tables import read_table
from tierline.sources.versioned import VersionedTable
from tierline.workspace import new_run_dir

PLATFORM_TABLES = [
    "users",
    "profiles",
    "contract_types",
    "contracts",
    "movies",
    "movie_views",
    "ratings",
]
ALL_TABLES = [
    "sales_raw",
    "late_sales",
    *PLATFORM_TABLES,
    "shop_customers",
    "shop_products",
    "shop_orders",
]


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------------- views


def movie_view_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views (distinct user and day) and distinct viewers of every catalog movie."""
    return platform.movie_view_counts(_t(spark, data_dir, "movies"), _t(spark, data_dir, "movie_views"))


def top_movies_by_viewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten catalog movies with the most distinct viewers, ranked."""
    return platform.top_movies_by_viewers(
        _t(spark, data_dir, "movies"), _t(spark, data_dir, "movie_views")
    ).orderBy("rank")


def approx_distinct_viewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct viewers per viewed catalog movie."""
    return platform.approx_distinct_viewers(
        _t(spark, data_dir, "movies"), _t(spark, data_dir, "movie_views")
    )


def monthly_active_viewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and distinct view rows per calendar month."""
    return platform.monthly_active_viewers(_t(spark, data_dir, "movie_views"))


def plan_viewing_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and viewers per month and subscription plan, and those without a running contract."""
    return platform.plan_viewing_by_month(_t(spark, data_dir, "movie_views"), _t(spark, data_dir, "contracts"))


def user_last_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest viewing day, movies watched that day and total views."""
    return platform.user_last_view(_t(spark, data_dir, "users"), _t(spark, data_dir, "movie_views"))


def views_before_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views dated before the viewing user registered, with the gap in days."""
    return platform.views_before_registration(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "movie_views")
    )


# ----------------------------------------------------------------- ratings


def latest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (movie id, user), stored as a new version of the current table."""
    current = platform.latest_ratings(_t(spark, data_dir, "ratings"))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'latest_ratings')}/current_ratings")
    v = table.overwrite(current, operation="UPSERT")
    return table.read(v)


def movie_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of the current ratings per movie id."""
    return platform.movie_rating_summary(platform.latest_ratings(_t(spark, data_dir, "ratings")))


def ratings_without_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of movies the rating user never viewed."""
    return platform.ratings_without_views(
        platform.latest_ratings(_t(spark, data_dir, "ratings")), _t(spark, data_dir, "movie_views")
    )


def rating_model_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bias model on 90% of current ratings; RMSE on the rest vs the mean."""
    root = new_run_dir(spark, "rating_model")
    # Computed once and checkpointed to the shared folder: training and
    # evaluation read the examples several times.
    examples = (
        platform.latest_ratings(_t(spark, data_dir, "ratings"))
        .filter(F.col("rating").isNotNull())
        .select("imdb_id", "user_nickname", "rating")
        .withColumn("test", holdout_flag(["imdb_id", "user_nickname"]))
        .checkpoint()
    )
    train = examples.filter(~F.col("test"))
    test = examples.filter(F.col("test"))
    model = train_bias_model(train)
    model.save(f"{root}/model")
    predictions = model.predict(test)
    predictions.write.mode("errorifexists").parquet(f"{root}/test_predictions")
    stored = spark.read.parquet(f"{root}/test_predictions")
    train_rows = train.count()
    return stored.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        rmse(stored, "rating", F.col("prediction")).alias("rmse_model"),
        rmse(stored, "rating", F.lit(model.mu)).alias("rmse_baseline"),
    )


def movie_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unrated movies that every user who has rated any would probably like best."""
    ratings = _t(spark, data_dir, "ratings")
    return recommend_movies(platform.latest_ratings(ratings), ratings)


# --------------------------------------------------------------- contracts


def active_contracts_by_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a contract active on 2025-01-01, per plan."""
    return platform.active_contracts_by_plan(
        _t(spark, data_dir, "contracts"), _t(spark, data_dir, "contract_types")
    )


def overlapping_contracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one user's contracts whose date ranges share a day."""
    return platform.overlapping_contracts(_t(spark, data_dir, "contracts"))


def shared_account_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked through a shared email (case and spaces ignored) or dni."""
    users = _t(spark, data_dir, "users")
    members = (
        users.select(
            F.lit("email").alias("kind"),
            F.lower(F.trim("email")).alias("value"),
            F.col("nickname").alias("node"),
        )
        .unionByName(
            _t(spark, data_dir, "profiles").select(
                F.lit("dni").alias("kind"), F.col("dni").alias("value"), F.col("user_nickname").alias("node")
            )
        )
        .unionByName(
            _t(spark, data_dir, "contracts").select(
                F.lit("dni").alias("kind"), F.col("dni").alias("value"), F.col("user_nickname").alias("node")
            )
        )
        .filter(F.col("value").isNotNull())
        .join(users.select(F.col("nickname").alias("node")), "node", "left_semi")
        .withColumn("group", F.struct("kind", "value"))
        .select("group", "node")
        .distinct()
    )
    edges = star_edges(members, "group", "node")
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        F.col("node").alias("nickname"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# --------------------------------------------------------------- integrity


def primary_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the platform tables held by several rows or with a NULL part."""
    return integrity.primary_key_violations(_tables(spark, data_dir, PLATFORM_TABLES))


def foreign_key_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys of the platform tables that name no parent row."""
    return integrity.foreign_key_orphans(_tables(spark, data_dir, PLATFORM_TABLES))


def not_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of users and profiles with NULL in a required column."""
    return integrity.not_null_violations(_tables(spark, data_dir, ["users", "profiles"]))


def unique_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in users.email or profiles.dni."""
    return integrity.unique_violations(_tables(spark, data_dir, ["users", "profiles"]))


def case_insensitive_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nicknames and emails that collide once case and accents are ignored."""
    return integrity.case_insensitive_conflicts(_t(spark, data_dir, "users"))


def platform_collation_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform keys that collide, or find a parent, only if case and accents are ignored."""
    return integrity.collation_conflicts(_tables(spark, data_dir, PLATFORM_TABLES))


def _typed_load(spark: SparkSession, df: DataFrame, rules, name: str):
    root = new_run_dir(spark, f"{name}_typed_load")
    accepted, rejected = integrity.split_by_type(df, rules)
    VersionedTable(spark, f"{root}/{name}").overwrite(accepted, operation="LOAD")
    rejects = VersionedTable(spark, f"{root}/{name}_rejects")
    v = rejects.overwrite(rejected, operation="LOAD")
    return rejects.read(v)


def users_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users into the typed table; returns the rejected rows with reasons."""
    rejected = _typed_load(spark, _t(spark, data_dir, "users"), integrity.USERS_TARGET, "users")
    return rejected.select("nickname", "reasons")


def ratings_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings into the typed table; returns the rejected rows with reasons."""
    rejected = _typed_load(spark, _t(spark, data_dir, "ratings"), integrity.RATINGS_TARGET, "ratings")
    return rejected.select("imdb_id", "user_nickname", "rating", "reasons")


def platform_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load profiles, plans, contracts, movies and views into typed tables; returns the rejected rows' keys."""
    return integrity.rejected_keys(
        {n: _typed_load(spark, _t(spark, data_dir, n), rules, n) for n, rules in integrity.PLATFORM_TARGETS.items()}
    )


def restrict_delete_movies_job(spark: SparkSession, data_dir: str, before_year: int = 1960) -> DataFrame:
    """Delete old movies that no view or rating references; tells for each whether and why not."""
    root = new_run_dir(spark, "restrict_delete_movies")
    stored = VersionedTable(spark, f"{root}/movies")
    stored.overwrite(_t(spark, data_dir, "movies"), operation="WRITE")
    movies, keys, reference = stored.read(), ["title", "director"], ["movie_title", "movie_director"]
    children = {"view_rows": "movie_views", "rating_rows": "ratings"}
    old = movies.filter(F.col("release_year") < before_year).select(*keys)
    counted = integrity.reference_counts(old, keys, {c: (_t(spark, data_dir, n), reference) for c, n in children.items()})
    free = (F.col("view_rows") == 0) & (F.col("rating_rows") == 0)
    counted.withColumn("deleted", free).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    stored.overwrite(movies.join(report.filter("deleted"), keys, "left_anti").select(*movies.columns), operation="DELETE")
    return report


def change_plans(
    spark: SparkSession, data_dir: str, deleted: tuple[str, ...] = ("PLAN-S",), renames: tuple[tuple[str, str], ...] = (("PLAN-B", "PLAN-BASIC"),)
) -> VersionedTable:
    """Withdraw and rename plans, in their contracts too; returns the stored contracts, as given and changed."""
    root = new_run_dir(spark, "cascade_change_plans")
    gone, applied, refused = integrity.code_changes(_t(spark, data_dir, "contract_types"), "code", deleted, dict(renames))
    spark.createDataFrame(list(refused.items()), "old string, new string").write.parquet(f"{root}/refused_renames")
    for name, column in (("contract_types", "code"), ("contracts", "contract_type")):
        stored = VersionedTable(spark, f"{root}/{name}")
        stored.overwrite(_t(spark, data_dir, name), operation="WRITE")
        stored.overwrite(integrity.change_codes(stored.read(), column, gone, applied), operation="UPDATE")
    return stored


def cascade_change_plans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw and rename plans, in their contracts too; returns the contracts afterwards."""
    return change_plans(spark, data_dir).read()


def change_with_children(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], references: list[integrity.Reference], changed: str,
    keys: list[str], changes: DataFrame, restricted: list[tuple[DataFrame, list[str]]],
) -> dict[str, DataFrame]:
    """Delete and rename rows of ``changed`` and carry it through every table that references it.

    Tables are stored below ``root`` as given and then as changed, and refused
    changes with their reason in ``root``/refused_changes. See
    ``operators.cascades`` for ``changes`` and ``restricted``.
    """
    stored = {name: VersionedTable(spark, f"{root}/{name}") for name in tables}
    before = {name: table.read(table.overwrite(tables[name])) for name, table in stored.items()}
    cascades.accepted_changes(before[changed], keys, changes, restricted).write.parquet(f"{root}/judged_changes")
    judged = spark.read.parquet(f"{root}/judged_changes")
    judged.filter("reason IS NOT NULL").write.parquet(f"{root}/refused_changes")
    after = cascades.cascade(before, references, changed, keys, judged.filter("reason IS NULL").drop("reason"))
    return {name: stored[name].read(stored[name].overwrite(rows, operation="CASCADE")) for name, rows in after.items()}


def contract_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the contracts gained and lost when plans were withdrawn and renamed."""
    contracts = change_plans(spark, data_dir)
    return row_changes(contracts.read(0), contracts.read(1))


def contract_plan_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's plans in order of time, with gaps and switches."""
    return platform.contract_plan_changes(_t(spark, data_dir, "contracts"))


def viewer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new users who still watch movies in later months."""
    return platform.viewer_retention(_t(spark, data_dir, "users"), _t(spark, data_dir, "movie_views"))


def _users_without_registration(users: DataFrame) -> DataFrame:
    return users.filter(F.col("registration_date").isNull()).select("nickname")


def _blockers(spark: SparkSession, data_dir: str, changed: DataFrame) -> DataFrame:
    return integrity.referencing_rows(
        changed,
        {"movie_views": _t(spark, data_dir, "movie_views"), "ratings": _t(spark, data_dir, "ratings")},
    )


def restrict_blocked_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """View and rating rows that block deleting users without a registration date."""
    users = _t(spark, data_dir, "users")
    return _blockers(spark, data_dir, _users_without_registration(users))


def cascade_delete_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced users without a registration date, with their children."""
    root = new_run_dir(spark, "cascade_delete")
    names = ["users", "profiles", "contracts"]
    stored = {n: VersionedTable(spark, f"{root}/{n}") for n in names}
    before = {}
    for n in names:
        v = stored[n].overwrite(_t(spark, data_dir, n), operation="WRITE")
        before[n] = v
    users = stored["users"].read()
    candidates = _users_without_registration(users)
    blockers = _blockers(spark, data_dir, candidates)
    blockers.write.mode("errorifexists").parquet(f"{root}/blocked")
    deletable = integrity.unreferenced(candidates, spark.read.parquet(f"{root}/blocked"))
    after_tables = integrity.delete_cascade(
        deletable, users, {"profiles": stored["profiles"].read(), "contracts": stored["contracts"].read()}
    )
    after_tables["users"] = after_tables.pop("__parent__")
    after = {n: stored[n].overwrite(after_tables[n], operation="DELETE") for n in names}
    parts = [
        spark.createDataFrame(
            [(n, _rows(stored[n], before[n]), _rows(stored[n], after[n]))],
            "table_name string, rows_before bigint, rows_after bigint",
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rows(table: VersionedTable, version: int) -> int:
    return table.rows_written(version)


def cascade_rename_users_job(spark: SparkSession, data_dir: str, max_length: int = 50) -> DataFrame:
    """Shorten over-long nicknames and rewrite them in profiles and contracts.

    A nickname stays if views or ratings reference it, if its short form is
    taken, or if another nickname would get the same short form.
    """
    root = new_run_dir(spark, "cascade_rename")
    names = ["users", "profiles", "contracts"]
    stored = {n: VersionedTable(spark, f"{root}/{n}") for n in names}
    for n in names:
        stored[n].overwrite(_t(spark, data_dir, n), operation="WRITE")
    users = stored["users"].read()
    proposed = users.filter(F.length("nickname") > max_length).select(
        F.col("nickname").alias("old"), F.substring("nickname", 1, max_length).alias("new")
    )
    blockers = _blockers(spark, data_dir, proposed.select(F.col("old").alias("nickname")))
    free = proposed.join(
        blockers.select(F.col("user_nickname").alias("old")), "old", "left_anti"
    ).join(users.select(F.col("nickname").alias("new")), "new", "left_anti")
    wanted = free.distinct().groupBy("new").agg(F.count(F.lit(1)).alias("olds"))
    free = free.distinct().join(wanted.filter("olds = 1").select("new"), "new", "left_semi")
    free.write.mode("errorifexists").parquet(f"{root}/applied_mappings")
    mapping = spark.read.parquet(f"{root}/applied_mappings")
    proposed.join(mapping, "old", "left_anti").write.mode("errorifexists").parquet(f"{root}/refused_mappings")
    counts = []
    for n, col in [("users", "nickname"), ("profiles", "user_nickname"), ("contracts", "user_nickname")]:
        current = stored[n].read()
        stored[n].overwrite(integrity.rename_keys(current, mapping, col), operation="UPDATE")
        counts.append(
            current.groupBy(F.col(col).alias("old")).agg(F.count(F.lit(1)).alias("rows"))
            .join(mapping, "old")
            .select(F.lit(n).alias("table_name"), F.col("old").alias("old_nickname"),
                    F.col("new").alias("new_nickname"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -------------------------------------------------------------------- shop


def order_product_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product listed in an order, with the product's name and price."""
    return shop.order_product_lines(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_products"))


def order_total_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total disagrees with the prices of the listed products."""
    return shop.order_total_mismatches(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_products"))


def customer_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, spend and first and last order time per shop customer."""
    return shop.customer_order_summary(_t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_orders"))


def orders_missing_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer reference names no customer."""
    return shop.orders_missing_customer(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"))


def customer_documents_nested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer documents embedding their orders, written as JSON lines and read back."""
    customers = _t(spark, data_dir, "shop_customers")
    docs = shop.nest_orders_in_customers(customers, _t(spark, data_dir, "shop_orders"))
    path = f"{new_run_dir(spark, 'customer_documents')}/clientes"
    write_documents(docs, path)
    return read_documents(spark, path, schema=docs.schema)


# --------------------------------------------------------------- profiling


def collection_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table."""
    return profiling.row_counts(_tables(spark, data_dir, ALL_TABLES))


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column's position, name and type with its table's row count."""
    return profiling.table_profile(spark, _tables(spark, data_dir, ALL_TABLES))


def table_profile_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct, middle and frequent values of every column, from summaries stored as a table."""
    stored = VersionedTable(spark, f"{new_run_dir(spark, 'table_profile_estimates')}/summaries")
    for name, df in _tables(spark, data_dir, ALL_TABLES).items():
        stored.append(profiling.column_summaries(df, name))
    return profiling.profile_estimates(stored.read())


def column_null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the platform and shop tables."""
    return profiling.column_null_counts(_tables(spark, data_dir, list(profiling.PROFILED_COLUMNS)))


def preview_rows_job(spark: SparkSession, data_dir: str, table: str = "shop_customers",
                     n: int = 20, key: str = "_id") -> DataFrame:
    """The first rows of a table by its key."""
    return profiling.preview(_t(spark, data_dir, table), key, n)


def movies_import_named_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Copy the catalog into a versioned table, register a name, query it by name.

    Without an explicit ``name`` each run registers its own, so two runs in one
    session never see each other's copy.
    """
    root = new_run_dir(spark, "movies_import")
    name = name or "movies_" + root.rsplit("-", 1)[-1]
    table = VersionedTable(spark, f"{root}/movies")
    table.overwrite(_t(spark, data_dir, "movies"), operation="WRITE")
    table.register(name)
    return spark.sql(f"SELECT * FROM {name}")
