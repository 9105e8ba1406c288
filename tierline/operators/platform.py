"""Movie platform analytics: views, ratings and contracts.

Views are heavily skewed (a few movies and one very active user hold a large
share), so every report aggregates views *before* joining them to the catalog
or to users: the join then sees one row per key instead of every view.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nulls_lowest(c: str) -> list[Column]:
    """Sort-key fields under which NULL is lower than every value."""
    return [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(f"_v_{c}")]


# ---------------------------------------------------------------- view reports


def views_per_movie(views: DataFrame) -> DataFrame:
    """Distinct (user, day) views and distinct viewers per viewed (title, director).

    Staged instead of two distinct counts (which Spark plans by doubling every
    view row): exact repeats are removed, then days are counted per
    (movie, user), then summed per movie. The view rows are shuffled once and
    a hot movie is spread over its users in the second step.
    """
    movie = [F.col("movie_title").alias("title"), F.col("movie_director").alias("director")]
    per_user = (
        views.select(*movie, "user_nickname", "view_date")
        .distinct()
        .groupBy("title", "director", "user_nickname")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return per_user.groupBy("title", "director").agg(
        F.sum("days").alias("views"),
        F.count("user_nickname").alias("viewers"),
    )


def movie_view_counts(movies: DataFrame, views: DataFrame) -> DataFrame:
    """Views and viewers for every catalog movie (0 when never viewed)."""
    per_movie = views_per_movie(views)
    return (
        movies.select("title", "director")
        .join(per_movie, ["title", "director"], "left")
        .select(
            "title",
            "director",
            F.coalesce("views", F.lit(0)).alias("views"),
            F.coalesce("viewers", F.lit(0)).alias("viewers"),
        )
    )


def top_movies_by_viewers(movies: DataFrame, views: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("viewers").desc(), F.col("title").asc(), F.col("director").asc()]
    top = movie_view_counts(movies, views).select("title", "director", "viewers").orderBy(*order).limit(k)
    # k rows at most: one ordered window is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title",
        "director",
        "viewers",
    )


def approx_distinct_viewers(movies: DataFrame, views: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct viewers per viewed catalog movie, from mergeable HLL sketches.

    A sketch with 2**12 slots has a relative standard error of about 1.6%;
    while a movie has few viewers the sketch still holds their hashes one by
    one, so small counts are practically exact. Sketches are built per task and
    merged, so no movie's views are gathered in one place.
    """
    sketch = F.hll_sketch_agg(F.col("user_nickname"), lg_config_k)
    est = views.filter(F.col("user_nickname").isNotNull()).groupBy(
        F.col("movie_title").alias("title"), F.col("movie_director").alias("director")
    ).agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_viewers"))
    return movies.select("title", "director").join(est, ["title", "director"], "inner")


def monthly_active_viewers(views: DataFrame) -> DataFrame:
    """Distinct viewers and distinct view rows per calendar month, staged like
    ``views_per_movie`` so the view rows are shuffled once."""
    per_user = (
        views.filter(F.col("view_date").isNotNull())
        .select("user_nickname", "movie_title", "movie_director", "view_date")
        .distinct()
        .groupBy(F.trunc("view_date", "month").alias("month_start"), "user_nickname")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_user.groupBy("month_start").agg(
        F.count("user_nickname").alias("viewers"),
        F.sum("rows").alias("views"),
    )


def contract_periods(contracts: DataFrame) -> DataFrame:
    """(user_nickname, contract_type, start_date, end_date): days covered by a plan, each day once.

    Contracts of one user and plan that overlap become one period. They are
    first reduced to one row per start day, so the window over a user and plan
    holds at most one row per calendar day. Open periods end in 9999.
    """
    ends = F.coalesce("end_date", F.lit(_dt.date(9999, 12, 31)))
    starts = (
        contracts.select("user_nickname", "contract_type", "start_date", ends.alias("end_date"))
        .filter(F.col("contract_type").isNotNull() & (F.col("start_date") <= F.col("end_date")))
        .groupBy("user_nickname", "contract_type", "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    plan = Window.partitionBy("user_nickname", "contract_type").orderBy("start_date")
    reached = F.max("end_date").over(plan.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_date") > reached, F.lit(True)).cast("int")
    return (
        starts.withColumn("begins", begins)
        .withColumn("period", F.sum("begins").over(plan))
        .groupBy("user_nickname", "contract_type", "period")
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
        .drop("period")
    )


def plan_viewing_by_month(views: DataFrame, contracts: DataFrame) -> DataFrame:
    """Views and viewers per month and subscription plan; plan NULL: watched without a running contract.

    Repeated rows count once, and a view under two plans counts for both. Views
    are counted per user and day before they meet the contracts, so a very
    active user costs one row per day there.
    """
    days = (
        views.filter(F.col("view_date").isNotNull())
        .select("user_nickname", "movie_title", "movie_director", "view_date")
        .distinct()
        .groupBy("user_nickname", "view_date")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    periods = contract_periods(contracts)
    covered = (days["user_nickname"] == periods["user_nickname"]) & days["view_date"].between(periods["start_date"], periods["end_date"])
    per_user = (
        days.join(periods, covered, "left")
        .groupBy(F.trunc("view_date", "month").alias("month_start"), "contract_type", days["user_nickname"])
        .agg(F.sum("views").alias("views"))
    )
    return per_user.groupBy("month_start", "contract_type").agg(F.sum("views").alias("views"), F.count("user_nickname").alias("viewers"))


def user_last_view(users: DataFrame, views: DataFrame) -> DataFrame:
    """Each user's latest viewing day, movies watched that day and total views.

    Three aggregations and no join on raw views: distinct view rows, then per
    (user, day), then per user picking the latest day with ``max`` of a struct.
    """
    distinct_views = views.filter(F.col("view_date").isNotNull()).select(
        "user_nickname", "movie_title", "movie_director", "view_date"
    ).distinct()
    per_day = distinct_views.groupBy("user_nickname", "view_date").agg(
        F.count(F.lit(1)).alias("movies"),
    )
    per_user = per_day.groupBy("user_nickname").agg(
        F.max(F.struct("view_date", "movies")).alias("last"),
        F.sum("movies").alias("total_views"),
    )
    return users.select("nickname").join(
        per_user, users["nickname"] == per_user["user_nickname"], "left"
    ).select(
        "nickname",
        F.col("last.view_date").alias("last_view"),
        F.coalesce(F.col("last.movies"), F.lit(0)).alias("movies_that_day"),
        F.coalesce(F.col("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
    )


def views_before_registration(users: DataFrame, views: DataFrame) -> DataFrame:
    u = users.select("nickname", "registration_date").filter(F.col("registration_date").isNotNull())
    v = views.filter(F.col("view_date").isNotNull())
    return (
        v.join(u, v["user_nickname"] == u["nickname"], "inner")
        .filter(F.col("view_date") < F.col("registration_date"))
        .select(
            "user_nickname",
            "movie_title",
            "movie_director",
            "view_date",
            "registration_date",
            F.datediff("registration_date", "view_date").cast("int").alias("days_early"),
        )
    )


def user_profile_join(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users with their profiles: inner equi-join on the nickname, all columns kept."""
    return users.join(profiles, users["nickname"] == profiles["user_nickname"], "inner")


# --------------------------------------------------------------------- ratings


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (imdb_id, user): latest date, then highest rating,
    then greatest comment; NULL ranks lowest in each. Equal rows collapse."""
    order_key = F.struct(
        *_nulls_lowest("rating_date"),
        *_nulls_lowest("rating"),
        *_nulls_lowest("comment"),
        *_nulls_lowest("movie_title"),
        *_nulls_lowest("movie_director"),
    )
    best = ratings.groupBy("imdb_id", "user_nickname").agg(F.max(order_key).alias("k"))
    return best.select(
        "imdb_id",
        "user_nickname",
        F.col("k._v_movie_title").alias("movie_title"),
        F.col("k._v_movie_director").alias("movie_director"),
        F.col("k._v_rating").alias("rating"),
        F.col("k._v_comment").alias("comment"),
        F.col("k._v_rating_date").alias("rating_date"),
    )


def ratings_without_views(current: DataFrame, views: DataFrame) -> DataFrame:
    """Current ratings of a movie the rating user never viewed (exact text match).

    Views are reduced to distinct (user, title, director) first, so a very
    active viewer costs one row per movie before the anti join.
    """
    watched = views.select(
        "user_nickname", "movie_title", "movie_director"
    ).dropna().distinct()
    keys = ["user_nickname", "movie_title", "movie_director"]
    return (
        current.filter(F.col("movie_title").isNotNull() & F.col("movie_director").isNotNull())
        .join(watched, keys, "left_anti")
        .select("imdb_id", "user_nickname", "movie_title", "movie_director", "rating", "rating_date")
    )


def movie_rating_summary(current: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of the non-NULL current ratings per movie id."""
    return current.groupBy("imdb_id").agg(
        F.count("rating").alias("ratings"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


# ------------------------------------------------------------------- contracts


def active_contracts_by_plan(
    contracts: DataFrame, contract_types: DataFrame, on: _dt.date | str = "2025-01-01"
) -> DataFrame:
    d = F.lit(on).cast("date")
    active = contracts.filter(
        (F.col("start_date") <= d)
        & (F.col("end_date").isNull() | (F.col("end_date") >= d))
        & ~F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False))
    )
    per_plan = active.groupBy("contract_type").agg(
        F.count_distinct("user_nickname").alias("active_users")
    )
    return contract_types.join(
        per_plan, contract_types["code"] == per_plan["contract_type"], "left"
    ).select("code", "description", F.coalesce("active_users", F.lit(0)).alias("active_users"))


_FAR_FUTURE = "9999-12-31"


def overlapping_contracts(contracts: DataFrame) -> DataFrame:
    """Pairs of one user's contracts whose closed date ranges overlap.

    Output-sensitive and split by day, so one very active user never lands in
    a single task:

    * starts are counted per (user, day) and summed cumulatively over the
      user's distinct days (a window over days, not over rows);
    * ranges are numbered in (start, type, end) order: the starts before the
      range's start day plus its rank among the ranges starting that day;
    * the reach of a range is the cumulative start count up to its end day.

    Range i then overlaps exactly ranges i+1 .. reach(i), which are generated
    directly; pairs that do not overlap are never formed.
    """
    end_key = F.coalesce(F.col("end_date"), F.lit(_FAR_FUTURE).cast("date"))
    tuples = (
        contracts.select("user_nickname", "contract_type", "start_date", "end_date")
        .filter(F.col("start_date").isNotNull())
        .filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        .distinct()
        .withColumn("end_key", end_key)
    )
    per_day = (
        tuples.select("user_nickname", F.col("start_date").alias("day"), F.lit(1).alias("starts"))
        .unionByName(tuples.select("user_nickname", F.col("end_key").alias("day"), F.lit(0).alias("starts")))
        .groupBy("user_nickname", "day")
        .agg(F.sum("starts").alias("starts"))
    )
    upto = Window.partitionBy("user_nickname").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = per_day.withColumn("upto", F.sum("starts").over(upto))
    same_day = Window.partitionBy("user_nickname", "start_date").orderBy(
        "contract_type", F.col("end_date").asc_nulls_last()
    )
    numbered = (
        tuples.withColumn("rank_in_day", F.row_number().over(same_day))
        .join(
            cumulative.select(
                "user_nickname", F.col("day").alias("start_date"), "starts", F.col("upto").alias("upto_start")
            ),
            ["user_nickname", "start_date"],
        )
        .withColumn("pos", F.col("upto_start") - F.col("starts") + F.col("rank_in_day"))
        .join(
            cumulative.select("user_nickname", F.col("day").alias("end_key"), F.col("upto").alias("last")),
            ["user_nickname", "end_key"],
        )
        .select("user_nickname", "contract_type", "start_date", "end_date", "pos", "last")
    )
    partners = numbered.filter(F.col("last") > F.col("pos")).select(
        "user_nickname",
        F.col("contract_type").alias("t1"),
        F.col("start_date").alias("s1"),
        F.col("end_date").alias("e1"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("last"))).alias("pos"),
    )
    b = numbered.select(
        "user_nickname",
        "pos",
        F.col("contract_type").alias("t2"),
        F.col("start_date").alias("s2"),
        F.col("end_date").alias("e2"),
    )
    pairs = partners.join(b, ["user_nickname", "pos"])
    # Orient each pair: (type, start, end) ascending with a NULL end last.
    k1 = F.struct(F.col("t1"), F.col("s1"), F.col("e1").isNull(), F.col("e1"))
    k2 = F.struct(F.col("t2"), F.col("s2"), F.col("e2").isNull(), F.col("e2"))
    first = k1 < k2

    def pick(x: str, y: str) -> Column:
        return F.when(first, F.col(x)).otherwise(F.col(y))

    return pairs.select(
        "user_nickname",
        pick("t1", "t2").alias("type_a"),
        pick("s1", "s2").alias("start_a"),
        pick("e1", "e2").alias("end_a"),
        pick("t2", "t1").alias("type_b"),
        pick("s2", "s1").alias("start_b"),
        pick("e2", "e1").alias("end_b"),
    )


def contract_plan_changes(contracts: DataFrame) -> DataFrame:
    """A user's distinct contracts in order of time, each with the plan before it and the days between.

    Contracts that end before they start are left out; one without an end is
    open, and nothing after it leaves a gap.
    """
    terms = (
        contracts.select("user_nickname", "contract_type", "start_date", "end_date")
        .filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        .distinct()
    )
    ordered = Window.partitionBy("user_nickname").orderBy("start_date", F.col("end_date").asc_nulls_last(), "contract_type")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    until = F.max(F.coalesce("end_date", F.lit("9999-12-31").cast("date"))).over(earlier)
    return (
        terms.withColumn("seq", F.row_number().over(ordered))
        .withColumn("previous_type", F.lag("contract_type").over(ordered))
        .withColumn("gap_days", F.when(F.col("seq") > 1, F.greatest(F.lit(0), F.date_diff("start_date", until) - 1)))
        .withColumn("switched", F.col("contract_type") != F.col("previous_type"))
        .select("user_nickname", "seq", "contract_type", "start_date", "end_date", "previous_type", "switched", "gap_days")
    )


def viewer_retention(users: DataFrame, views: DataFrame) -> DataFrame:
    """Viewers among the users who registered in a month, for that month and each later one.

    Views are reduced to one row per user and month before they meet the users.
    """
    cohorts = users.select(F.col("nickname").alias("user_nickname"), F.trunc("registration_date", "month").alias("cohort_month")).dropna()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = views.select("user_nickname", F.trunc("view_date", "month").alias("month")).dropna().distinct()
    months_after = F.months_between("month", "cohort_month").cast("int")
    return (
        active.join(cohorts, "user_nickname")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("viewers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_after", "cohort_users", "viewers", (F.col("viewers") / F.col("cohort_users")).alias("retention"))
    )



# --------------------------------------------------------------------------
# Expected results as DuckDB SQL over the given tables; the tests compare the reports with them.

MOVIE_VIEW_COUNTS_SQL = """
WITH v AS (
  SELECT movie_title AS title, movie_director AS director,
         count(DISTINCT struct_pack(u := user_nickname, d := view_date)) AS views,
         count(DISTINCT user_nickname) AS viewers
  FROM movie_views GROUP BY 1, 2)
SELECT m.title, m.director, coalesce(v.views, 0) AS views, coalesce(v.viewers, 0) AS viewers
FROM movies m LEFT JOIN v ON m.title = v.title AND m.director = v.director"""

TOP_MOVIES_BY_VIEWERS_SQL = """
WITH c AS (""" + MOVIE_VIEW_COUNTS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY viewers DESC, title, director) AS INTEGER) AS rank,
       title, director, viewers
FROM c ORDER BY viewers DESC, title, director LIMIT 10"""

MONTHLY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(date_trunc('month', view_date) AS DATE) AS month_start,
       count(DISTINCT user_nickname) AS viewers,
       count(DISTINCT struct_pack(a := user_nickname, b := movie_title, c := movie_director, d := view_date)) AS views
FROM movie_views WHERE view_date IS NOT NULL GROUP BY 1"""

USER_LAST_VIEW_SQL = """
WITH dv AS (SELECT DISTINCT user_nickname, movie_title, movie_director, view_date
            FROM movie_views WHERE view_date IS NOT NULL),
last AS (SELECT user_nickname, max(view_date) AS last_view, count(*) AS total_views FROM dv GROUP BY 1),
day AS (SELECT dv.user_nickname, count(DISTINCT struct_pack(t := movie_title, d := movie_director)) AS movies
        FROM dv JOIN last ON dv.user_nickname = last.user_nickname AND dv.view_date = last.last_view
        GROUP BY 1)
SELECT u.nickname, last.last_view, coalesce(day.movies, 0) AS movies_that_day,
       coalesce(last.total_views, 0) AS total_views
FROM users u LEFT JOIN last ON u.nickname = last.user_nickname
LEFT JOIN day ON u.nickname = day.user_nickname"""

VIEWS_BEFORE_REGISTRATION_SQL = """
SELECT v.user_nickname, v.movie_title, v.movie_director, v.view_date, u.registration_date,
       CAST(date_diff('day', v.view_date, u.registration_date) AS INTEGER) AS days_early
FROM movie_views v JOIN users u ON v.user_nickname = u.nickname
WHERE v.view_date IS NOT NULL AND u.registration_date IS NOT NULL
  AND v.view_date < u.registration_date"""

LATEST_RATINGS_SQL = """
SELECT imdb_id, user_nickname, movie_title, movie_director, rating, comment, rating_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY imdb_id, user_nickname
    ORDER BY rating_date DESC NULLS LAST, rating DESC NULLS LAST, comment DESC NULLS LAST,
             movie_title DESC NULLS LAST, movie_director DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1"""

MOVIE_RATING_SUMMARY_SQL = """
WITH cur AS (""" + LATEST_RATINGS_SQL + """)
SELECT imdb_id, count(rating) AS ratings, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM cur GROUP BY imdb_id"""

RATINGS_WITHOUT_VIEWS_SQL = """
WITH cur AS (""" + LATEST_RATINGS_SQL + """)
SELECT imdb_id, user_nickname, movie_title, movie_director, rating, rating_date FROM cur c
WHERE movie_title IS NOT NULL AND movie_director IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movie_views v
                  WHERE v.user_nickname = c.user_nickname AND v.movie_title = c.movie_title
                    AND v.movie_director = c.movie_director)"""

ACTIVE_CONTRACTS_BY_PLAN_SQL = """
WITH a AS (
  SELECT contract_type, count(DISTINCT user_nickname) AS n FROM contracts
  WHERE start_date <= DATE '2025-01-01'
    AND (end_date IS NULL OR end_date >= DATE '2025-01-01')
    AND NOT coalesce(end_date < start_date, false)
  GROUP BY 1)
SELECT t.code, t.description, coalesce(a.n, 0) AS active_users
FROM contract_types t LEFT JOIN a ON t.code = a.contract_type"""

OVERLAPPING_CONTRACTS_SQL = """
WITH t AS (SELECT DISTINCT user_nickname, contract_type, start_date, end_date FROM contracts
           WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
k AS (SELECT *, row_number() OVER (PARTITION BY user_nickname
                                   ORDER BY contract_type, start_date, end_date NULLS LAST) AS r
      FROM t)
SELECT a.user_nickname, a.contract_type AS type_a, a.start_date AS start_a, a.end_date AS end_a,
       b.contract_type AS type_b, b.start_date AS start_b, b.end_date AS end_b
FROM k a JOIN k b ON a.user_nickname = b.user_nickname AND a.r < b.r
WHERE a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
  AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')"""

DAILY_VIEW_COUNTS_SQL = """
SELECT view_date, movie_title, movie_director, count(DISTINCT user_nickname) AS views
FROM movie_views WHERE view_date IS NOT NULL GROUP BY 1, 2, 3"""

USER_PROFILE_JOIN_SQL = """
SELECT u.nickname, u.password, u.email, u.registration_date, p.user_nickname, p.dni,
       p.first_name, p.last_name, p.age, p.mobile_number, p.birth_date
FROM users u JOIN profiles p ON u.nickname = p.user_nickname"""

USERS_AS_GIVEN_SQL = "SELECT nickname, password, email, registration_date FROM users"

MOVIES_AS_GIVEN_SQL = "SELECT * FROM movies"

USERS_AFTER_UPDATES_SQL = """
SELECT nickname, password,
       CASE WHEN email <> lower(trim(email, ' ')) THEN lower(trim(email, ' ')) ELSE email END AS email,
       coalesce(registration_date, DATE '2022-01-01') AS registration_date
FROM users"""

CONTRACT_PLAN_CHANGES_SQL = """
WITH terms AS (
  SELECT DISTINCT user_nickname, contract_type, start_date, end_date FROM contracts
  WHERE end_date IS NULL OR end_date >= start_date),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_nickname ORDER BY start_date, end_date NULLS LAST, contract_type)::INT AS seq
  FROM terms)
SELECT n.user_nickname, n.seq, n.contract_type, n.start_date, n.end_date, p.contract_type AS previous_type,
  n.contract_type <> p.contract_type AS switched,
  CASE WHEN n.seq = 1 THEN NULL
       WHEN EXISTS (SELECT 1 FROM numbered e WHERE e.user_nickname = n.user_nickname AND e.seq < n.seq AND e.end_date IS NULL) THEN 0
       ELSE greatest(0, n.start_date - 1 - (SELECT max(e.end_date) FROM numbered e WHERE e.user_nickname = n.user_nickname AND e.seq < n.seq))
  END::INT AS gap_days
FROM numbered n LEFT JOIN numbered p ON p.user_nickname = n.user_nickname AND p.seq = n.seq - 1"""

VIEWER_RETENTION_SQL = """
WITH cohorts AS (SELECT nickname, date_trunc('month', registration_date)::DATE AS cohort_month FROM users WHERE registration_date IS NOT NULL)
SELECT *, viewers / cohort_users AS retention FROM (
  SELECT cohort_month, date_diff('month', cohort_month, view_date)::INT AS months_after,
    (SELECT count(*) FROM cohorts s WHERE s.cohort_month = c.cohort_month) AS cohort_users,
    count(DISTINCT nickname) AS viewers
  FROM cohorts c JOIN movie_views ON user_nickname = nickname
  WHERE view_date >= cohort_month
  GROUP BY cohort_month, months_after)"""

PLAN_VIEWING_BY_MONTH_SQL = """
WITH watched AS (SELECT DISTINCT * FROM movie_views WHERE view_date IS NOT NULL),
planned AS (
  SELECT DISTINCT w.*, c.contract_type FROM watched w LEFT JOIN contracts c
    ON c.user_nickname = w.user_nickname AND c.start_date <= w.view_date AND (c.end_date IS NULL OR c.end_date >= w.view_date))
SELECT date_trunc('month', view_date)::DATE AS month_start, contract_type, count(*) AS views, count(DISTINCT user_nickname) AS viewers
FROM planned GROUP BY ALL"""
