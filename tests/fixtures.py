"""Small made-up source tables for expected-value tests.

Every value here is invented for the tests; the tables follow the declared
source schemas so that the jobs read them as they read real sources.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

SCHEMAS = {
    "wallet_txns": (
        "id string, txndetailsid string, transactionreference string, walletdetailsid string, txntype string, "
        "transactionstatus string, transactiondomain string, interchangeaction string, clientdetails string, "
        "amount double, interchange_amount decimal(24,6), service_fees decimal(24,6), hasservicefees boolean, "
        "isreversedflag boolean, transaction_createdat_local timestamp_ntz, transaction_modifiedat_local timestamp_ntz, "
        "transaction_commitat_local timestamp_ntz, loaddate timestamp_ntz"
    ),
    "wallet_versions": "id string, walletid string, walletnumber string, profileid string, partnerid string, "
                       "currentflag boolean, validfrom_local timestamp_ntz, validto_local timestamp_ntz",
    "staff_members": "id string, employee_mobile string, clientid string, employee_createdat_local timestamp_ntz, "
                     "employee_deletedat_local timestamp_ntz, job_title string",
    "client_accounts": "id string, clientid string, clientname string, industry string, createdat_local timestamp_ntz",
    "wallet_profiles": "id string, walletprofileid string, partnerid string, profilename string, "
                       "createdat_local timestamp_ntz",
    "calendar_days": "date_id bigint, full_date date, day_of_week int, day_name string, month_of_year int, "
                     "calendar_year int, is_weekend boolean",
    "day_times": "time_id bigint, full_time string, hour_of_day int, minute_of_hour int, second_of_minute int, "
                 "day_period string",
    "scheme_fees": "transactiontype string, transactiondomain string, amount decimal(24,6), vat decimal(9,6), "
                   "updated_by string",
    "processor_prices": "transactiontype string, entity string, protocol string, price decimal(24,6), "
                        "createdat timestamp_ntz, endedat timestamp_ntz",
    "bank_transfers": "id string, originaltransactionid string, bankpaymentid string, corepayfees decimal(24,6), "
                      "axisfees_aibyte_transform string, createdat_local timestamp_ntz, transferstatus string",
    "bank_payouts": "bankpaymentid string, discount decimal(24,6), vat decimal(9,6), "
                    "payment_createdat_local timestamp_ntz, payment_channel string",
    "disbursement_lines": "id string, wallettransactionreference string, employeefees decimal(24,6), "
                          "fees_aibyte_transform string, employeefeesdiscount decimal(24,6), "
                          "transactionfeesdiscount_aibyte_transform string, employeefeesvat_aibyte_transform string, "
                          "transactionfeesvat_aibyte_transform string, beneficiary_count int, "
                          "createdat_local timestamp_ntz",
}

POSTED = "TransactionStatus_POSTED"
OFF_US = "TransactionDomains_OFF_US"
ON_US = "TransactionDomains_ON_US"
CREATED = datetime(2024, 1, 10, 13, 5, 59)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def txn(id_: str, txntype: str, **kw) -> tuple:
    """A made-up transaction: posted, off-us, amount 100, flags false, fees NULL unless given."""
    row = dict(
        id=id_, txndetailsid="D" + id_, transactionreference="R" + id_, walletdetailsid="W1",
        txntype="TransactionTypes_" + txntype, transactionstatus=POSTED, transactiondomain=OFF_US,
        interchangeaction=None, clientdetails='{"clientId": 7}', amount=100.0, interchange_amount=None,
        service_fees=None, hasservicefees=False, isreversedflag=False, transaction_createdat_local=CREATED,
        transaction_modifiedat_local=CREATED, transaction_commitat_local=None, loaddate=datetime(2024, 1, 11),
    )
    row.update(kw)
    for k in ("interchange_amount", "service_fees"):
        row[k] = D(row[k])
    cols = [c.split()[0] for c in SCHEMAS["wallet_txns"].split(", ")]
    return tuple(row[c] for c in cols)


def default_tables() -> dict[str, list[tuple]]:
    types = ["RECEIVE_P2P", "SEND_SME_DEPOSIT", "ATM_CASH_OUT"]
    return {
        "wallet_versions": [("WK1", "W1", "M1", "P1", "retail", True, datetime(2023, 1, 1), None)],
        "staff_members": [("E1", "M1", "7", datetime(2024, 1, 5), datetime(2024, 1, 20), "clerk")],
        "client_accounts": [("C7", "7", "Client seven", None, datetime(2023, 1, 1))],
        "wallet_profiles": [("PK1", "P1", "retail", "basic", datetime(2023, 1, 1))],
        "calendar_days": [(20240110, date(2024, 1, 10), 3, "Wednesday", 1, 2024, False)],
        "day_times": [(130500, "13:05:00", 13, 5, 0, "afternoon"), (130559, "13:05:59", 13, 5, 59, "afternoon")],
        "scheme_fees": [("TransactionTypes_" + t, OFF_US, D(2), D("1.14"), "test") for t in types],
        "processor_prices": [],
        "bank_transfers": [],
        "bank_payouts": [],
        "disbursement_lines": [],
    }


def write_sources(spark: SparkSession, txns: list[tuple], **tables: list[tuple]) -> str:
    """Write the given rows (defaults for the rest) as a folder of source tables; returns the folder."""
    folder = tempfile.mkdtemp(prefix="profitloom-test-")
    content = {**default_tables(), **tables, "wallet_txns": txns}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(content[name], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
