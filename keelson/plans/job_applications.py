"""Configuration of the job-application load: staging layout, target layout,
column rules and the seven lookups.

The operators are generic; this module is the only place that knows the names
of the extract, the application table and its lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from keelson.operators.conform import ColumnSpec

SOURCE_TABLE = "WDJobApplicationExtract"
TARGET_TABLE = "JOB_APP"
SOURCE_SYSTEM = "Workday"
SOURCE_SUBSYSTEM = "Not Applicable"

BATCH_COL = "SourceExtractedDate"
LOADED_COL = "LoadedAt"
RAW_KEY = "ApplicationID"

# The 37 text columns of the extract, in delivery order.
STAGING_TEXT_COLUMNS = [
    "ApplicationID", "CandidateID", "ReqID", "JobProfileID",
    "CreatedDateTime", "ModifiedDateTime", "OfferSentDate", "OfferExtendedDate",
    "OfferAcceptDate", "OfferDeclineDate", "DateRescinded", "ExpectedStartDate",
    "ReportsToManager", "ReferredBy",
    "RARSTATUS", "RelocationPolicy", "DispositionReason", "SourceReferenceType",
    "SourceReferringValue", "SrcAvenueType", "OfferDeclineReason",
    "SalaryCurrencyCode", "OfferCurrency",
    "EUWorkEligibility", "ImmigrationRequired", "ReachedHiringManagerReviewFlag",
    "ReachedHiringManagerScreenFlag", "ReachedRecruiterScreenFlag", "SrcAvenueValue",
    "RelocationRequired", "OfferOptions", "OfferBase", "OfferBonus", "OfferSigningBonus",
    "AllowanceAmount1", "AllowanceAmount2", "AllowanceAmount3",
]
STAGING_COLUMNS = STAGING_TEXT_COLUMNS + [BATCH_COL, LOADED_COL]

STAGING_SCHEMA = StructType(
    [StructField(c, StringType()) for c in STAGING_TEXT_COLUMNS]
    + [StructField(BATCH_COL, DateType()), StructField(LOADED_COL, TimestampNTZType())]
)

KEY_COLUMNS = ["JOB_APP_ID", "JOB_APP_SRC_SYS_ID", "JOB_APP_SUB_SRC_SYS_ID"]
AUDIT_COLUMNS = [
    "ETL_CREATE_DATETM", "ETL_CREATE_EMP_LOGIN_NAME", "ETL_UPDATE_DATETM", "ETL_UPDATE_EMP_LOGIN_NAME",
]

# Lengths the four text IDs are stored with.
ID_LENGTHS = {"JOB_APP_ID": 510, "CAND_ID": 510, "JOB_REQN_ID": 100, "JOB_CODE": 50}


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table fed by one staging column and referenced by one ID column."""

    table: str
    source: str
    id_column: str
    label: str

    @property
    def task_name(self) -> str:
        return f"LOAD_{self.table}_EXTRACT"


# The seven lookups in the order the main load runs them.
LOOKUPS = [
    LookupSpec("JOB_OFFR_STAT_TYP", "RARSTATUS", "JOB_OFFR_STAT_TYP_ID", "offer status"),
    LookupSpec("RELOC_POLICY_TYP", "RelocationPolicy", "JOB_REQN_RELOC_POLICY_TYP_ID", "relocation policy"),
    LookupSpec("DISPOSTN_REASN_TYP", "DispositionReason", "JOB_APP_DISPOSTN_REASN_TYP_ID", "disposition reason"),
    LookupSpec("JOB_APP_SRC_REF_TYP", "SourceReferenceType", "JOB_APP_SRC_REF_TYP_ID", "source type"),
    LookupSpec("JOB_APP_SUB_SRC_REF_TYP", "SourceReferringValue", "JOB_APP_SUB_SRC_REF_TYP_ID", "sub-source"),
    LookupSpec("JOB_APP_SRC_REFRL_TYP", "SrcAvenueType", "JOB_APP_SRC_REFRL_TYP_ID", "referral type"),
    LookupSpec("JOB_OFFR_DECLN_REASN_TYP", "OfferDeclineReason", "JOB_OFFR_DECLN_REASN_TYP_ID", "decline reason"),
]
LOOKUP_BY_TABLE = {s.table: s for s in LOOKUPS}
MAIN_TASK = f"LOAD_{TARGET_TABLE}_EXTRACT"
TARGETS = [TARGET_TABLE] + [s.table for s in LOOKUPS]


def _lookup(target: str) -> ColumnSpec:
    spec = next(s for s in LOOKUPS if s.id_column == target)
    return ColumnSpec(target, spec.source, "lookup", spec.table, "int")


# Rules for the 39 typed columns of the application table, in table order.
COLUMN_SPECS = [
    ColumnSpec("JOB_APP_ID", "ApplicationID", "bounded", 510),
    ColumnSpec("JOB_APP_SRC_SYS_ID", None, "constant", "src_sys_id", "short"),
    ColumnSpec("JOB_APP_SUB_SRC_SYS_ID", None, "constant", "sub_src_sys_id", "short"),
    ColumnSpec("CAND_ID", "CandidateID", "bounded", 510),
    ColumnSpec("JOB_REQN_ID", "ReqID", "bounded", 100),
    ColumnSpec("JOB_CODE", "JobProfileID", "bounded", 50),
    ColumnSpec("JOB_APP_CREATE_DATE", "CreatedDateTime", "date"),
    ColumnSpec("JOB_APP_UPDATE_DATE", "ModifiedDateTime", "date"),
    ColumnSpec("JOB_OFFR_SENT_DATE", "OfferSentDate", "date"),
    ColumnSpec("JOB_OFFR_EXTEND_DATE", "OfferExtendedDate", "date"),
    ColumnSpec("JOB_OFFR_ACCPT_DATE", "OfferAcceptDate", "date"),
    ColumnSpec("JOB_OFFR_DECLN_DATE", "OfferDeclineDate", "date"),
    ColumnSpec("JOB_OFFR_RESCIND_DATE", "DateRescinded", "date"),
    ColumnSpec("EXPECT_START_DATE", "ExpectedStartDate", "date"),
    ColumnSpec("MGR_EMP_ID", "ReportsToManager", "employee_id"),
    ColumnSpec("REFRL_EMP_ID", "ReferredBy", "employee_id"),
    _lookup("JOB_OFFR_STAT_TYP_ID"),
    _lookup("JOB_REQN_RELOC_POLICY_TYP_ID"),
    _lookup("JOB_APP_DISPOSTN_REASN_TYP_ID"),
    _lookup("JOB_APP_SRC_REF_TYP_ID"),
    _lookup("JOB_APP_SUB_SRC_REF_TYP_ID"),
    _lookup("JOB_APP_SRC_REFRL_TYP_ID"),
    _lookup("JOB_OFFR_DECLN_REASN_TYP_ID"),
    ColumnSpec("JOB_REQN_SAL_CURRN_CODE", "SalaryCurrencyCode", "fixed_char", 3),
    ColumnSpec("JOB_OFFR_SAL_CURRN_CODE", "OfferCurrency", "fixed_char", 3),
    ColumnSpec("EU_WRK_ELIG_FLAG", "EUWorkEligibility", "yes_no"),
    ColumnSpec("IMMI_REQ_FLAG", "ImmigrationRequired", "yes_no"),
    ColumnSpec("REACH_MGR_REVIEW_FLAG", "ReachedHiringManagerReviewFlag", "yes_no"),
    ColumnSpec("REACH_MGR_SCREEN_FLAG", "ReachedHiringManagerScreenFlag", "yes_no"),
    ColumnSpec("REACH_RECRUIT_SCREEN_FLAG", "ReachedRecruiterScreenFlag", "yes_no"),
    ColumnSpec("REFRL_FLAG", "SrcAvenueValue", "strict_int", "smallint", "short"),
    ColumnSpec("RELOC_REQ_FLAG", "RelocationRequired", "yes_no"),
    ColumnSpec("JOB_OFFR_STOCK_OPTN_CNT", "OfferOptions", "strict_int", "int", "int"),
    ColumnSpec("JOB_OFFR_BASE_AMT_LOCAL", "OfferBase", "strict_decimal"),
    ColumnSpec("JOB_OFFR_BONUS_AMT_LOCAL", "OfferBonus", "strict_decimal"),
    ColumnSpec("JOB_OFFR_SIGN_BONUS_AMT_LOCAL", "OfferSigningBonus", "strict_decimal"),
    ColumnSpec("ALW_1_AMT_LOCAL", "AllowanceAmount1", "money"),
    ColumnSpec("ALW_2_AMT_LOCAL", "AllowanceAmount2", "money"),
    ColumnSpec("ALW_3_AMT_LOCAL", "AllowanceAmount3", "money"),
]
SPEC_BY_TARGET = {s.target: s for s in COLUMN_SPECS}
TYPED_COLUMNS = [s.target for s in COLUMN_SPECS]
PAYLOAD_SPECS = [s for s in COLUMN_SPECS if s.target not in KEY_COLUMNS]
PAYLOAD_COLUMNS = [s.target for s in PAYLOAD_SPECS]
TARGET_COLUMNS = TYPED_COLUMNS + AUDIT_COLUMNS
STRICT_SPECS = [s for s in COLUMN_SPECS if s.strict]

# Rules by family, for the single-purpose cleansing reports.
ID_SPECS = [s for s in COLUMN_SPECS if s.rule == "bounded"]
DATE_SPECS = [s for s in COLUMN_SPECS if s.rule == "date"]
FLAG_SPECS = [s for s in COLUMN_SPECS if s.rule == "yes_no"]
INT_SPECS = [s for s in COLUMN_SPECS if s.rule == "strict_int"]
DECIMAL_SPECS = [s for s in COLUMN_SPECS if s.rule == "strict_decimal"]
MONEY_SPECS = [s for s in COLUMN_SPECS if s.rule == "money"]
EMPLOYEE_SPECS = [s for s in COLUMN_SPECS if s.rule == "employee_id"]
CURRENCY_SPECS = [s for s in COLUMN_SPECS if s.rule == "fixed_char"]
