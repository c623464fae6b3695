"""One survey run: the shared intermediate tables and every published product, built lazily.

``SurveyRun`` wires the operators together once. Each property is a DataFrame
(a logical plan, not data); nothing runs until an action or a write. Products
that share inputs share the same plan objects, so a job that writes several
tables can persist or checkpoint the shared parts once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smolt import config as C
from smolt.functions import lookup
from smolt.operators import catch as K
from smolt.operators import effort as E
from smolt.operators import gates as G
from smolt.operators import lengths as L
from smolt.operators import origin as O
from smolt.operators import precision as PR
from smolt.operators import quality as Q
from smolt.operators import rates as R
from smolt.operators import recoveries as RC
from smolt.operators import releases as RL
from smolt.operators import reports as P
from smolt.operators import timing as TM
from smolt.operators.ordering import numbered
from smolt.sources.tables import SurveyTables, input_state, load_survey

CHN_TRAWL_CATS = ("CustomRaceGroup", "Origin")
RBT_CATS = ("Origin",)
# Whether Spark adapts a plan as it runs; for a kept table, as set when ``persist`` is called.
ADAPTIVE = "spark.sql.adaptive.enabled"


class SurveyRun:
    """Lazily built tables of one run over ``tables`` with settings ``cfg``.

    Intermediate tables read by several products (effort, cleaned catch, origin
    counts) are kept, so each is computed once:
    they are cached in memory, spilling to disk, when first computed. ``release()``
    drops them; a lost executor's blocks are recomputed from lineage. Building a
    product starts no job. ``share=False`` keeps plain plans.
    """

    def __init__(self, tables: SurveyTables, cfg: C.SurveyConfig = C.DEFAULT, share: bool = True):
        self.t = tables
        self.cfg = cfg
        self.share = share
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.share:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept.append(df)
        return df

    def _keep_by_sample(self, df: DataFrame) -> DataFrame:
        """Keeps a table that lies in partitions by SampleID so that joins and sums by sample use it as it lies.

        Spark takes the partitions of a kept table for unknown if its plan is adaptive, and would shuffle it again for
        each of them.
        """
        conf = df.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "false")
        try:
            return self._keep(df)
        finally:
            conf.set(ADAPTIVE, before)

    def release(self) -> None:
        """Drops every table this run persisted (nothing to do once its session has stopped)."""
        kept, self._kept = self._kept, []
        if not kept or self.t.samples.sparkSession.sparkContext._jsc is None:
            return
        for df in kept:
            df.unpersist()

    # ---- effort -------------------------------------------------------------
    @cached_property
    def window_samples(self) -> DataFrame:
        return E.report_window(self.t.samples, self.cfg.window_start, self.cfg.window_end)

    @cached_property
    def valid(self) -> DataFrame:
        return self._keep_by_sample(E.valid_samples(self.t.samples, self.t.stations, self.cfg))

    @cached_property
    def trawl(self) -> DataFrame:
        return E.trawl_effort(self.valid)

    @cached_property
    def seine(self) -> DataFrame:
        return E.seine_effort(self.valid)

    # Bounded by stations x days, whatever the number of samples.
    @cached_property
    def trawl_usable(self) -> DataFrame:
        return self._keep(R.usable_samples(self.trawl, R.TRAWL_LEVELS[0]))

    @cached_property
    def seine_usable(self) -> DataFrame:
        return self._keep(R.usable_samples(self.seine, R.SEINE_LEVELS[0]))

    # ---- catch --------------------------------------------------------------
    @cached_property
    def spliced(self) -> DataFrame:
        return K.splice_corrections(self.t.catch, self.t.corrected_tags, self.valid, self.cfg.cutover)

    @cached_property
    def spliced_code_counts(self) -> DataFrame:
        return K.spliced_code_counts(self.t.catch, self.t.corrected_tags, self.valid, self.cfg.cutover)

    @cached_property
    def clean_partials(self) -> DataFrame:
        """Partial sums of the cleaned catch per sample, code combination and fork length."""
        return self._keep_by_sample(
            K.cleaned_partials(self.t.catch, self.t.corrected_tags, self.valid, self.cfg.cutover, K.LENGTH_KEYS))

    @cached_property
    def clean(self) -> DataFrame:
        return self._keep_by_sample(K.merge_partial_sums(self.clean_partials, K.CATCH_KEYS))

    def share_with(self, other: SurveyRun) -> None:
        """Lets ``other``, which differs in its cutover date only, use this run's effort and sums of the recorded catch.

        The sums leave fork lengths out, so both runs still make length tables from the catch itself.
        """
        sums = self._keep_by_sample(K.sampled_partials(self.t.catch, self.valid, K.CATCH_KEYS))
        other.valid, other.trawl_usable, other.seine_usable = self.valid, self.trawl_usable, self.seine_usable
        for run in (self, other):
            run.clean = run._keep_by_sample(K.splice_sums(sums, run.t.corrected_tags, run.valid, run.cfg.cutover))

    @cached_property
    def length_freq(self) -> DataFrame:
        return K.merge_partial_sums(self.clean_partials, K.LENGTH_KEYS)

    def sorted_length_freq(self) -> DataFrame:
        """The length-frequency table with each row's place in its sort order."""
        return numbered(self.length_freq, K.LENGTH_KEYS).select("Position", *K.LENGTH_KEYS, "SumOfCatchCount")

    @cached_property
    def tag_read_catch(self) -> DataFrame:
        return K.catch_with_tag_reads(self.t.catch, self.t.tag_reads)

    @cached_property
    def clean_index(self) -> DataFrame:
        return self._keep(K.clean_catch_index(self.tag_read_catch))

    @cached_property
    def registry(self) -> DataFrame:
        return RL.release_registry(self.t.releases)

    # ---- origin counts ------------------------------------------------------
    @cached_property
    def chn_trawl_expansion(self) -> DataFrame:
        return O.chinook_expansion(self.clean, self.registry, self.trawl)

    @cached_property
    def chn_seine_expansion(self) -> DataFrame:
        return O.chinook_expansion(self.clean, self.registry, self.seine)

    @cached_property
    def chn_trawl_counts(self) -> DataFrame:
        return self._keep(O.chinook_origin_counts(self.chn_trawl_expansion, C.REPORT))

    @cached_property
    def chn_seine_counts(self) -> DataFrame:
        return self._keep(O.chinook_origin_counts(self.chn_seine_expansion, C.REPORT))

    @cached_property
    def rbt_trawl_counts(self) -> DataFrame:
        return self._keep_by_sample(O.steelhead_origin_counts(self.clean, self.trawl))

    @cached_property
    def rbt_seine_counts(self) -> DataFrame:
        return self._keep_by_sample(O.steelhead_origin_counts(self.clean, self.seine))

    @cached_property
    def index_expansion(self) -> DataFrame:
        return O.index_expansion(self.clean_index, self.registry, self.trawl)

    @cached_property
    def index_counts(self) -> DataFrame:
        return self._keep(O.index_origin_counts(self.index_expansion, C.INDEX))

    @cached_property
    def index_rbt_counts(self) -> DataFrame:
        return self._keep_by_sample(O.steelhead_origin_counts(self.clean_index, self.trawl))

    # ---- domains --------------------------------------------------------------
    @cached_property
    def chn_trawl_domain(self) -> DataFrame:
        return R.category_domain(self.chn_trawl_counts, self.trawl, "CustomRaceGroup")

    @cached_property
    def chn_seine_domain(self) -> DataFrame:
        return R.category_domain(self.chn_seine_counts, self.seine, "CustomRaceGroup")

    @cached_property
    def rbt_trawl_domain(self) -> DataFrame:
        return R.category_domain(self.rbt_trawl_counts, self.trawl)

    @cached_property
    def rbt_seine_domain(self) -> DataFrame:
        return R.category_domain(self.rbt_seine_counts, self.seine)

    # ---- per-sample CPUE (dense grids) -----------------------------------------
    def chinook_trawl_sample_cpue(self) -> DataFrame:
        cols = ("SampleID", "FieldYear", "MONTH", "DAY", "description", "StationCode", "MethodCode", "Volume")
        out = R.sample_cpue(self.trawl, self.chn_trawl_counts, self.chn_trawl_domain, CHN_TRAWL_CATS, cols)
        return out.select(*cols, F.lit(C.CHINOOK).alias("OrganismCode"), *CHN_TRAWL_CATS, "Count", "CPUE")

    def chinook_seine_sample_cpue(self) -> DataFrame:
        cols = ("SampleID", "FieldYear", "MONTH", "RegionCode", "StationCode", "Volume")
        out = R.sample_cpue(self.seine, self.chn_seine_counts, self.chn_seine_domain, CHN_TRAWL_CATS, cols)
        return out.select(*cols, F.lit(C.CHINOOK).alias("OrganismCode"), *CHN_TRAWL_CATS, "Count", "CPUE")

    def steelhead_trawl_sample_cpue(self) -> DataFrame:
        cols = ("SampleID", "FieldYear", "MONTH", "DAY", "description", "StationCode", "Volume")
        out = R.sample_cpue(self.trawl, self.rbt_trawl_counts, self.rbt_trawl_domain, RBT_CATS, cols)
        return out.select(*cols, F.lit(C.STEELHEAD).alias("OrganismCode"), "Origin", "Count", "CPUE")

    # ---- monthly and annual means ------------------------------------------
    def _means(self, effort, counts, domain, cats, levels, usable) -> DataFrame:
        level_cols = sorted({c for lv in levels for c in lv})
        eff = effort.select("SampleID", "Volume", *level_cols)
        cnt = counts.select("SampleID", *cats, "Count")
        for c in cats:
            cnt = cnt.filter(F.col(c).isNotNull())
        return R.nested_means(eff, cnt, domain, cats, levels, usable)

    # Monthly means of every field year are computed once per series and kept: they are
    # small (sites x months x years x categories) and feed both the report-year monthly
    # table (a filter, since the category domain spans all years anyway) and the annual means.
    @cached_property
    def _chn_trawl_monthly_all(self) -> DataFrame:
        m = self._means(self.trawl, self.chn_trawl_counts, self.chn_trawl_domain, CHN_TRAWL_CATS, R.TRAWL_LEVELS,
                        self.trawl_usable)
        return self._keep(m.select("FieldYear", "MONTH", "description", F.lit(C.CHINOOK).alias("OrganismCode"),
                                   "CustomRaceGroup", "Origin", "AvgCPUE"))

    @cached_property
    def _chn_seine_monthly_all(self) -> DataFrame:
        m = self._means(self.seine, self.chn_seine_counts, self.chn_seine_domain, CHN_TRAWL_CATS, R.SEINE_LEVELS,
                        self.seine_usable)
        return self._keep(m.select("FieldYear", "MONTH", "RegionCode", F.lit(C.CHINOOK).alias("OrganismCode"),
                                   "CustomRaceGroup", "Origin", "AvgCPUE"))

    @cached_property
    def _rbt_trawl_monthly_all(self) -> DataFrame:
        m = self._means(self.trawl, self.rbt_trawl_counts, self.rbt_trawl_domain, RBT_CATS, R.TRAWL_LEVELS,
                        self.trawl_usable)
        return self._keep(m.select("FieldYear", "MONTH", "description", F.lit(C.STEELHEAD).alias("OrganismCode"),
                                   "Origin", "AvgCPUE"))

    @cached_property
    def _rbt_seine_monthly_all(self) -> DataFrame:
        m = self._means(self.seine, self.rbt_seine_counts, self.rbt_seine_domain, RBT_CATS, R.SEINE_LEVELS,
                        self.seine_usable)
        return self._keep(m.select("FieldYear", "MONTH", "RegionCode", F.lit(C.STEELHEAD).alias("OrganismCode"),
                                   "Origin", "AvgCPUE"))

    @staticmethod
    def _for_year(monthly: DataFrame, year: int | None) -> DataFrame:
        return monthly if year is None else monthly.filter(F.col("FieldYear") == year)

    def chinook_trawl_monthly(self, year: int | None) -> DataFrame:
        return self._for_year(self._chn_trawl_monthly_all, year)

    def chinook_seine_monthly(self, year: int | None) -> DataFrame:
        return self._for_year(self._chn_seine_monthly_all, year)

    def steelhead_trawl_monthly(self, year: int | None) -> DataFrame:
        return self._for_year(self._rbt_trawl_monthly_all, year)

    def steelhead_seine_monthly(self, year: int | None) -> DataFrame:
        return self._for_year(self._rbt_seine_monthly_all, year)

    def chinook_trawl_annual(self) -> DataFrame:
        return R.annual_means(self.chinook_trawl_monthly(None),
                              ("FieldYear", "description", "OrganismCode", "CustomRaceGroup", "Origin"))

    def chinook_seine_annual(self) -> DataFrame:
        return R.annual_means(self.chinook_seine_monthly(None),
                              ("FieldYear", "RegionCode", "OrganismCode", "CustomRaceGroup", "Origin"))

    def steelhead_trawl_annual(self) -> DataFrame:
        return R.annual_means(self.steelhead_trawl_monthly(None), ("FieldYear", "description", "OrganismCode", "Origin"))

    def steelhead_seine_annual(self) -> DataFrame:
        return R.annual_means(self.steelhead_seine_monthly(None), ("FieldYear", "RegionCode", "OrganismCode", "Origin"))

    # ---- run timing and recoveries --------------------------------------------
    def passage_timing(self) -> DataFrame:
        """Dates by which shares of each field year's trawl catch rate had passed a site, per species and race group."""
        return TM.passage_timing(self.trawl, *self._trawl_species())

    @staticmethod
    def _species(chn_counts, rbt_counts, chn_domain, rbt_domain) -> tuple[DataFrame, DataFrame]:
        """Fish of each sample per species and race group, over all origins, and the species of the gear's reports."""
        chinook = F.concat(F.lit("CHN_"), F.col("CustomRaceGroup")).alias("Species")
        steelhead = F.lit(C.STEELHEAD).alias("Species")
        cells = chn_counts.filter(F.col("CustomRaceGroup").isNotNull()).select("SampleID", chinook, "Count")
        cells = cells.unionByName(rbt_counts.select("SampleID", steelhead, "Count"))
        species = chn_domain.select(chinook).unionByName(rbt_domain.select(steelhead)).distinct()
        return cells.groupBy("SampleID", "Species").agg(F.sum("Count").alias("Count")), species

    def _trawl_species(self) -> tuple[DataFrame, DataFrame]:
        return self._species(self.chn_trawl_counts, self.rbt_trawl_counts, self.chn_trawl_domain, self.rbt_trawl_domain)

    def _seine_species(self) -> tuple[DataFrame, DataFrame]:
        return self._species(self.chn_seine_counts, self.rbt_seine_counts, self.chn_seine_domain, self.rbt_seine_domain)

    def gate_passage(self) -> DataFrame:
        """Catch rates on days with the channel gate open and closed, for trawl sites and seine regions."""
        cols = ("SampleID", "SampleDate", "StationCode", "Volume")
        trawl = self.trawl.select(*cols, F.col("description").alias("Location"))
        seine = self.seine.select(*cols, E.region_location().alias("Location"))
        return G.gate_passage(trawl, *self._trawl_species(), self.t.gate_log).unionByName(
            G.gate_passage(seine, *self._seine_species(), self.t.gate_log))

    def release_recoveries(self) -> DataFrame:
        return RC.release_recoveries(self.t.releases, self.clean, self.valid)

    def delta_transit(self) -> DataFrame:
        """Days that releases took from the entrance trawls to the exit trawl; only codes that were released count."""
        codes = self.t.releases.select(F.col("tag_code_or_release_id").alias("TagCode"))
        return TM.delta_transit(RC.recovered_fish(self.clean).join(codes, "TagCode", "left_semi"), self.trawl)

    def length_race_accuracy(self) -> DataFrame:
        return RC.length_race_accuracy(self.t.releases, self.clean)

    # ---- annual index --------------------------------------------------------
    def annual_index(self) -> DataFrame:
        """Annual CPUE per 10,000 m3 at the index sites for four Chinook races and steelhead."""
        sites = list(C.INDEX.trawl_sites)
        chn_domain = R.per_group_domain(self.index_counts, self.trawl, "Race", C.INDEX_RACES)
        chn = self._means(self.trawl, self.index_counts, chn_domain, ("Race", "Origin"), R.TRAWL_LEVELS,
                        self.trawl_usable)
        rbt_domain = R.category_domain(self.index_rbt_counts, self.trawl)
        rbt = self._means(self.trawl, self.index_rbt_counts, rbt_domain, ("Origin",), R.TRAWL_LEVELS,
                        self.trawl_usable)
        monthly = chn.select("FieldYear", "MONTH", "description", F.lit(C.CHINOOK).alias("Species"), "Race",
                             "Origin", "AvgCPUE").unionByName(
            rbt.select("FieldYear", "MONTH", "description", F.lit(C.STEELHEAD).alias("Species"),
                       F.lit(None).cast("string").alias("Race"), "Origin", "AvgCPUE")
        ).filter(F.col("description").isin(sites))
        annual = monthly.groupBy("FieldYear", "description", "Species", "Race", "Origin").agg(
            F.avg("AvgCPUE").alias("_avg")
        )
        return annual.select(
            "FieldYear",
            F.col("description").alias("Location"),
            "Species",
            "Race",
            lookup("Origin", C.INDEX_ORIGIN_NAMES).alias("Origin"),
            (F.col("_avg") * F.lit(self.cfg.rate_volume)).alias("AnnualCPUE"),
        )

    # ---- lengths ----------------------------------------------------------------
    @cached_property
    def chinook_length_weights(self) -> DataFrame:
        return L.chinook_length_weights(self.length_freq, self.trawl, self.cfg)

    @cached_property
    def steelhead_length_weights(self) -> DataFrame:
        return L.steelhead_length_weights(self.length_freq, self.trawl, self.cfg)

    def chinook_lengths(self) -> DataFrame:
        return L.expand_with_counts(self.chinook_length_weights, L.CHINOOK_LENGTH_COLUMNS)

    def steelhead_lengths(self) -> DataFrame:
        return L.expand_with_counts(self.steelhead_length_weights, L.STEELHEAD_LENGTH_COLUMNS)

    def uncounted_steelhead(self) -> DataFrame:
        return L.uncounted_steelhead(self.length_freq, self.trawl, self.cfg)

    # ---- combined tables and figures ---------------------------------------------
    def combined_monthly(self) -> DataFrame:
        y = self.cfg.report_year
        return P.combine_reports(self.chinook_trawl_monthly(y), self.chinook_seine_monthly(y),
                                 self.steelhead_trawl_monthly(y), self.steelhead_seine_monthly(y), with_month=True)

    def combined_annual(self) -> DataFrame:
        return P.combine_reports(self.chinook_trawl_annual(), self.chinook_seine_annual(),
                                 self.steelhead_trawl_annual(), self.steelhead_seine_annual(), with_month=False)

    def annual_precision(self) -> DataFrame:
        """The combined annual rates with their standard errors."""
        site, region = F.col("description"), E.region_location()
        chinook, steelhead = F.concat(F.lit("CHN_"), F.col("CustomRaceGroup")), F.lit(C.STEELHEAD)
        series = (
            (self.trawl, self.chn_trawl_counts, self.chn_trawl_domain, CHN_TRAWL_CATS, R.TRAWL_LEVELS, site, chinook),
            (self.seine, self.chn_seine_counts, self.chn_seine_domain, CHN_TRAWL_CATS, R.SEINE_LEVELS, region, chinook),
            (self.trawl, self.rbt_trawl_counts, self.rbt_trawl_domain, RBT_CATS, R.TRAWL_LEVELS, site, steelhead),
            (self.seine, self.rbt_seine_counts, self.rbt_seine_domain, RBT_CATS, R.SEINE_LEVELS, region, steelhead),
        )
        months = [
            PR.monthly_spread(effort, counts.dropna(subset=list(cats)), domain, cats, levels).select(
                "FieldYear", location.alias("Location"), species.alias("Species"), "Origin", "n", "mean", "variance")
            for effort, counts, domain, cats, levels, location, species in series
        ]
        return PR.annual_precision(reduce(DataFrame.unionByName, months), ("FieldYear", "Location", "Species", "Origin"))

    def report_tables(self) -> dict[str, DataFrame]:
        """The ten report tables in publishing order."""
        y = self.cfg.report_year
        return {
            "CHNcustom_Trawl_Monthly_Means_CurrentYear": self.chinook_trawl_monthly(y),
            "CHNcustom_Trawl_Annual_Means": self.chinook_trawl_annual(),
            "CHNcustom_SEIN_Monthly_Means_CurrentYear": self.chinook_seine_monthly(y),
            "CHNcustom_SEIN_Annual_Means": self.chinook_seine_annual(),
            "RBT_Trawl_Monthly_Means_CurrentYear": self.steelhead_trawl_monthly(y),
            "RBT_Trawl_Annual_Means": self.steelhead_trawl_annual(),
            "RBT_SEIN_Monthly_Means_CurrentYear": self.steelhead_seine_monthly(y),
            "RBT_SEIN_Annual_Means": self.steelhead_seine_annual(),
            "CHN_Chipps_FL": self.chinook_lengths(),
            "RBT_Chipps_FL": self.steelhead_lengths(),
        }

    # ---- checks ------------------------------------------------------------------
    def conservation_check(self) -> DataFrame:
        both = self.chn_trawl_counts.withColumn("Gear", F.lit("trawl")).unionByName(
            self.chn_seine_counts.withColumn("Gear", F.lit("seine"))
        )
        return O.conservation_failures(both, ("Gear", "SampleID", "CustomRaceGroup"), "Total_CHN")

    def index_conservation_check(self) -> DataFrame:
        return O.conservation_failures(self.index_counts, ("SampleID", "Race"), "Total_CHN").select(
            "SampleID", "Race", "origin_sum", "total"
        )

    def field_year_check(self) -> DataFrame:
        y = self.cfg.report_year
        return Q.field_year_check(
            {
                "chinook_trawl_monthly_means": self.chinook_trawl_monthly(y),
                "chinook_seine_monthly_means": self.chinook_seine_monthly(y),
                "steelhead_trawl_monthly_means": self.steelhead_trawl_monthly(y),
                "steelhead_seine_monthly_means": self.steelhead_seine_monthly(y),
            },
            y,
        )

    def tag_catch_detail(self) -> DataFrame:
        eff = self.trawl.filter(F.col("FieldYear") == self.cfg.report_year).select(
            "SampleID", "FieldYear", "MONTH", "DAY", "description", "StationCode", "MethodCode", "Volume"
        )
        exp = self.chn_trawl_expansion.drop("FieldYear", "OrganismCode")
        return eff.join(exp, "SampleID").select(
            "SampleID", "FieldYear", "MONTH", "DAY", "description", "StationCode", "MethodCode", "Volume",
            "TagCode", "RatioUnmarkedvsMarked", "Race", "MarkCode", "SumOfCatchCount", "Marked_Count",
            "Marked_Count_per_tagcode", "Unmarked_Count_per_tagcode",
        )


_current: dict[tuple, SurveyRun] = {}


def shared_run(spark, root: str, cfg: C.SurveyConfig = C.DEFAULT) -> SurveyRun:
    """The run over the tables in ``root`` with settings ``cfg``, shared by consecutive queries and jobs.

    Work over the same tables and settings reuses one run, so effort, cleaned
    catch and origin counts are computed and cached once for all of it. Asking for
    other tables or settings releases the previous run's cached tables, so a
    session holds at most one run's intermediates; a DataFrame returned earlier
    stays valid and recomputes what it needs. A run is given up as soon as an input
    file has changed.
    """
    key = (spark.sparkContext.applicationId, input_state(spark, root), cfg)
    if key not in _current:
        release_runs()
        _current[key] = SurveyRun(load_survey(spark, root), cfg, share=True)
    return _current[key]


def release_runs() -> None:
    """Drops the cached intermediates of the shared run."""
    while _current:
        _current.popitem()[1].release()
