"""Dimension and rate lookups of transaction rows.

All lookups are left joins: no match gives NULL columns and several matches
give several rows. Dimensions whose size is fixed (calendar, clock, rate
cards, wallet products) are broadcast. Wallets, staff and clients grow with the
data: they are counted and broadcast while every task can hold them, so that the
transactions stay where they are. Larger ones are joined by a shuffle, in which
``skew.left_lookup`` keeps NULL keys from meeting in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.identity import ts_literal
from ..functions.keys import calendar_date, client_ref, minute_text
from ..functions.money import MONEY, RATE
from ..sources.fee_text import parse_decimal_text
from .filters import SEND_BANK_PAYMENT, SEND_SME_DEPOSIT, SEND_SME_PAYROLL_DEPOSIT
from .skew import fits_every_task, left_lookup

# ---------------------------------------------------------------- dimensions


def current_wallets(wallets: DataFrame) -> DataFrame:
    """Wallet versions flagged current today (a false or NULL flag never counts)."""
    return wallets.where(F.coalesce(F.col("currentflag"), F.lit(False))).select(
        F.col("walletid").alias("w_walletid"),
        F.col("id").alias("wallet_key"),
        F.col("walletnumber").alias("w_walletnumber"),
        F.col("profileid").alias("w_profileid"),
        F.col("partnerid").alias("w_partnerid"),
    )


def profile_dim(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col("id").alias("profile_key"),
        F.col("walletprofileid").alias("p_walletprofileid"),
        F.col("partnerid").alias("p_partnerid"),
    )


def staff_dim(staff: DataFrame) -> DataFrame:
    return staff.select(
        F.col("id").alias("employee_key"),
        F.col("employee_mobile").alias("s_mobile"),
        F.col("employee_createdat_local").alias("s_start"),
        F.col("employee_deletedat_local").alias("s_end"),
    )


def client_dim(clients: DataFrame) -> DataFrame:
    return clients.select(F.col("id").alias("client_key"), F.col("clientid").alias("c_clientid"))


def date_dim(dates: DataFrame, prefix: str, key_name: str) -> DataFrame:
    return dates.select(F.col("full_date").alias(f"{prefix}_date"), F.col("date_id").cast("int").alias(key_name))


def time_dim(times: DataFrame, prefix: str, key_name: str) -> DataFrame:
    # Only clock rows at second 00 can equal a time truncated to the minute.
    return times.where(F.col("full_time").endswith(":00")).select(
        F.col("full_time").alias(f"{prefix}_time"), F.col("time_id").cast("int").alias(key_name)
    )


def bank_items(bank_transfers: DataFrame, bank_payouts: DataFrame) -> DataFrame:
    """Bank transfer items with their parent payment (items without a parent keep NULLs).

    Joined on the dimension side, before any transaction row is shuffled.
    """
    items = bank_transfers.select(
        F.col("originaltransactionid").alias("b_detailsid"),
        F.col("bankpaymentid"),
        F.col("corepayfees"),
        parse_decimal_text(F.col("axisfees_aibyte_transform"), MONEY, "axisfees_aibyte_transform").alias("bank_fee"),
    )
    payouts = bank_payouts.select(
        F.col("bankpaymentid").alias("bp_bankpaymentid"),
        F.col("discount").alias("payout_discount"),
        F.col("vat").alias("payout_vat"),
    )
    return left_lookup(items, payouts, [("bankpaymentid", "bp_bankpaymentid")]).drop(
        "bp_bankpaymentid"
    )


def payout_lines(disbursements: DataFrame, vat_type: str = RATE) -> DataFrame:
    """Disbursement fee lines with their text columns parsed as decimals."""

    def parsed(name: str, typ: str = MONEY):
        return parse_decimal_text(F.col(name), typ, name)

    return disbursements.select(
        F.col("wallettransactionreference").alias("d_reference"),
        F.col("employeefees").alias("efee"),
        parsed("fees_aibyte_transform").alias("tfee"),
        F.col("employeefeesdiscount").alias("ediscount"),
        parsed("transactionfeesdiscount_aibyte_transform").alias("tdiscount"),
        parsed("employeefeesvat_aibyte_transform", vat_type).alias("evat"),
        parsed("transactionfeesvat_aibyte_transform", vat_type).alias("tvat"),
    )


# ---------------------------------------------------------------- resolvers


def resolve_wallet(rows: DataFrame, wallets: DataFrame) -> DataFrame:
    """Add the current wallet version: wallet_key, w_walletnumber, w_profileid, w_partnerid."""
    current = current_wallets(wallets)
    return left_lookup(
        rows, current, [("walletdetailsid", "w_walletid")], fixed_size=fits_every_task(current)
    ).drop("w_walletid")


def resolve_profile(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add profile_key through the wallet's profile and partner (wallet products are a fixed set)."""
    return left_lookup(
        rows,
        profile_dim(profiles),
        [("w_profileid", "p_walletprofileid"), ("w_partnerid", "p_partnerid")],
        fixed_size=True,
    ).drop("p_walletprofileid", "p_partnerid")


def resolve_employee(
    rows: DataFrame, staff: DataFrame, at: str = "transaction_createdat_local"
) -> DataFrame:
    """Add employee_key: staff employed under the wallet's mobile number at time ``at``.

    Both bounds are inclusive; a NULL deletion time never matches.
    """
    at_col = F.col(at)
    within = (F.col("s_start") <= at_col) & (at_col <= F.col("s_end"))
    return left_lookup(
        rows, staff_dim(staff), [("w_walletnumber", "s_mobile")], within, fixed_size=fits_every_task(staff)
    ).drop("s_mobile", "s_start", "s_end")


def resolve_client(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Add client_key for the ``client_ref`` column."""
    return left_lookup(
        rows, client_dim(clients), [("client_ref", "c_clientid")], fixed_size=fits_every_task(clients)
    ).drop("c_clientid")


ROLES = {
    "modified": "transaction_modifiedat_local",
    "created": "transaction_createdat_local",
    "commit": "transaction_commitat_local",
}


def resolve_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Add date_txn_{modified,created,commit}_key from the calendar (broadcast, three roles)."""
    out = rows
    for role, ts in ROLES.items():
        prefix = f"d{role[:3]}"
        out = out.withColumn(f"{prefix}_on", calendar_date(F.col(ts)))
        out = left_lookup(
            out, date_dim(dates, prefix, f"date_txn_{role}_key"), [(f"{prefix}_on", f"{prefix}_date")], fixed_size=True
        ).drop(f"{prefix}_on", f"{prefix}_date")
    return out


def resolve_times(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Add time_txn_{modified,created,commit}_key for each time truncated to the minute."""
    out = rows
    for role, ts in ROLES.items():
        prefix = f"t{role[:3]}"
        out = out.withColumn(f"{prefix}_at", minute_text(F.col(ts)))
        out = left_lookup(
            out, time_dim(times, prefix, f"time_txn_{role}_key"), [(f"{prefix}_at", f"{prefix}_time")], fixed_size=True
        ).drop(f"{prefix}_at", f"{prefix}_time")
    return out


# ---------------------------------------------------------------- lookup reports


def scheme_rate_match(txns: DataFrame, scheme_fees: DataFrame) -> DataFrame:
    """Each transaction row with its payment-scheme fee rows (exact type and domain)."""
    fees = scheme_fees.select(
        F.col("transactiontype").alias("f_type"),
        F.col("transactiondomain").alias("f_domain"),
        F.col("amount").alias("fee_amount"),
        F.col("vat").alias("fee_vat"),
    )
    rows = txns.select("id", "txntype", "transactiondomain")
    return left_lookup(rows, fees, [("txntype", "f_type"), ("transactiondomain", "f_domain")], fixed_size=True).select(
        "id", "txntype", "transactiondomain", "fee_amount", "fee_vat"
    )


def bank_transfer_details(txns: DataFrame, bank_transfers: DataFrame, bank_payouts: DataFrame) -> DataFrame:
    """Bank-payment transactions with their transfer items and each item's parent payment."""
    rows = txns.where(F.col("txntype") == SEND_BANK_PAYMENT).select("id", "txndetailsid")
    items = bank_items(bank_transfers, bank_payouts)
    return left_lookup(rows, items, [("txndetailsid", "b_detailsid")]).select(
        "id",
        "txndetailsid",
        "bankpaymentid",
        "corepayfees",
        "bank_fee",
        "payout_discount",
        F.col("payout_vat").cast(RATE).alias("payout_vat"),
    )


def effective_prices(processor_prices: DataFrame) -> DataFrame:
    return processor_prices.select(
        F.col("transactiontype").alias("pp_type"),
        F.col("entity"),
        F.col("protocol"),
        F.col("price"),
        F.col("createdat").alias("pp_from"),
        F.col("endedat").alias("pp_to"),
    )


def price_period_cond(at: str, run_ts: str | datetime):
    """Transaction time inside [createdat, endedat], a NULL end standing for ``run_ts``."""
    at_col = F.col(at)
    return (F.col("pp_from") <= at_col) & (at_col <= F.coalesce(F.col("pp_to"), ts_literal(run_ts)))


def effective_processing_rate(txns: DataFrame, processor_prices: DataFrame, run_ts: str | datetime) -> DataFrame:
    """Bank-payment transactions with every processor price valid at their creation time."""
    rows = txns.where(F.col("txntype") == SEND_BANK_PAYMENT).select("id", "txntype", "transaction_createdat_local")
    return left_lookup(
        rows,
        effective_prices(processor_prices),
        [("txntype", "pp_type")],
        price_period_cond("transaction_createdat_local", run_ts),
        fixed_size=True,
    ).select("id", "transaction_createdat_local", "entity", "protocol", "price")


def payout_details(txns: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Business deposit and payroll transactions with their disbursement fee lines."""
    rows = txns.where(F.col("txntype").isin(SEND_SME_DEPOSIT, SEND_SME_PAYROLL_DEPOSIT)).select(
        "id", "transactionreference"
    )
    lines = payout_lines(disbursements, vat_type=MONEY)
    return left_lookup(rows, lines, [("transactionreference", "d_reference")]).select(
        "id",
        "transactionreference",
        F.col("efee").alias("employee_fees"),
        F.col("tfee").alias("fees"),
        F.col("ediscount").alias("employee_discount"),
        F.col("tdiscount").alias("transaction_discount"),
        F.col("evat").alias("employee_vat"),
        F.col("tvat").alias("transaction_vat"),
    )


def current_wallet_lookup(txns: DataFrame, wallets: DataFrame) -> DataFrame:
    rows = txns.select("id", "walletdetailsid")
    return resolve_wallet(rows, wallets).select(
        "id",
        "walletdetailsid",
        "wallet_key",
        F.col("w_walletnumber").alias("walletnumber"),
        F.col("w_profileid").alias("profileid"),
        F.col("w_partnerid").alias("partnerid"),
    )


def employee_at_time(txns: DataFrame, wallets: DataFrame, staff: DataFrame) -> DataFrame:
    rows = txns.select("id", "walletdetailsid", "transaction_createdat_local")
    with_wallet = resolve_wallet(rows, wallets)
    return resolve_employee(with_wallet, staff).select("id", "wallet_key", "employee_key")


def client_from_json(txns: DataFrame, clients: DataFrame) -> DataFrame:
    rows = txns.select("id", client_ref(F.col("clientdetails")).alias("client_ref"))
    return resolve_client(rows, clients).select("id", "client_ref", "client_key")


def date_keys(txns: DataFrame, dates: DataFrame) -> DataFrame:
    rows = txns.select("id", *ROLES.values())
    return resolve_dates(rows, dates).select(
        "id", "date_txn_modified_key", "date_txn_created_key", "date_txn_commit_key"
    )


def time_keys(txns: DataFrame, times: DataFrame) -> DataFrame:
    rows = txns.select("id", *ROLES.values())
    return resolve_times(rows, times).select(
        "id", "time_txn_modified_key", "time_txn_created_key", "time_txn_commit_key"
    )


def profile_lookup(txns: DataFrame, wallets: DataFrame, profiles: DataFrame) -> DataFrame:
    rows = txns.select("id", "walletdetailsid")
    return resolve_profile(resolve_wallet(rows, wallets), profiles).select("id", "wallet_key", "profile_key")


def profile_drift(txns: DataFrame, wallets: DataFrame) -> DataFrame:
    """Transactions whose wallet had another profile at the time than its current version has.

    Each current version is first paired with all versions of its wallet, which
    is as small as the wallet table. Transactions meet the pairs with differing
    profiles that were valid at their time, unless a version with the current
    profile was valid as well.
    """
    profile = ["profileid", "partnerid"]
    current = wallets.where("currentflag").select("walletid", F.col("id").alias("wallet_key"), *profile)
    past = wallets.select(
        "walletid", F.col("id").alias("past_wallet_key"), *[F.col(c).alias(f"past_{c}") for c in profile],
        "validfrom_local", "validto_local")
    same = (F.col("profileid") == F.col("past_profileid")) & (F.col("partnerid") == F.col("past_partnerid"))
    pairs = current.join(past, "walletid").withColumn("same", same)
    at = F.col("transaction_createdat_local")
    rows = txns.select(F.col("id").alias("txn_key"), "walletdetailsid", at)
    drifted = rows.join(pairs.where(~F.col("same")), (
        (F.col("walletdetailsid") == F.col("walletid")) & (F.col("validfrom_local") <= at)
        & (F.col("validto_local").isNull() | (at <= F.col("validto_local")))), "inner").drop(
        "walletid", "validfrom_local", "validto_local", "same")
    kept = pairs.where("same").select(
        F.col("wallet_key").alias("_kept"), F.col("validfrom_local").alias("_from"), F.col("validto_local").alias("_to"))
    unchanged = (F.col("wallet_key") == F.col("_kept")) & (F.col("_from") <= at) & (F.col("_to").isNull() | (at <= F.col("_to")))
    return drifted.join(kept, unchanged, "left_anti").drop("walletdetailsid").distinct().select(
        "txn_key", "transaction_createdat_local", "wallet_key", *profile, "past_wallet_key", *[f"past_{c}" for c in profile])
