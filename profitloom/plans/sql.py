"""Reference SQL (DuckDB dialect) stating what jobs return, used to test them.

Each entry is a complete query over the source tables registered as views
under their own names. Money is exact decimal; text fees are trimmed and cast.
"""

from __future__ import annotations

BILLABLE = "transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')"

TXN_COLS = (
    "id, txndetailsid, transactionreference, walletdetailsid, txntype, transactionstatus, transactiondomain, "
    "interchangeaction, clientdetails, amount, interchange_amount, service_fees, hasservicefees, isreversedflag, "
    "transaction_createdat_local, transaction_modifiedat_local, transaction_commitat_local, loaddate"
)

RUN_TS = "TIMESTAMP '2026-03-01 00:00:00'"


def T(name: str) -> str:
    return "'TransactionTypes_" + name + "'"


def _dec(expr: str, typ: str = "DECIMAL(24,6)") -> str:
    return f"CAST(trim({expr}) AS {typ})"


# Fee details as typed columns.
BANK_ITEMS = f"""
    SELECT bt.originaltransactionid, bt.bankpaymentid, bt.corepayfees,
           {_dec('bt.axisfees_aibyte_transform')} AS bank_fee,
           bp.discount AS payout_discount, bp.vat AS payout_vat
    FROM bank_transfers bt LEFT JOIN bank_payouts bp ON bt.bankpaymentid = bp.bankpaymentid
"""

_CLIENT_REF = ("CASE WHEN json_valid(t.clientdetails) THEN json_extract_string(t.clientdetails, '$.clientId') END")


def _minute(ts: str) -> str:
    return f"strftime({ts}, '%H:%M') || ':00'"


ORACLE_SQL: dict[str, str] = {
    "billable_transactions": f"SELECT {TXN_COLS} FROM wallet_txns WHERE {BILLABLE}",
    "rule_routing": f"""
        SELECT id, txntype,
          CASE WHEN txntype IN ({T('RECEIVE_P2P')}, {T('ATM_CASH_OUT')}, {T('ATM_CASH_IN')}, {T('RECEIVE_AGENT_CASH_IN')},
                                {T('RECEIVE_DEPOSIT')}, {T('RECEIVE_EXPAYNET')}) THEN 'C1'
               WHEN txntype IN ({T('BILL_PAYMENT')}, {T('TOP_UP')}) THEN 'C2'
               WHEN txntype = {T('SEND_BANK_PAYMENT')} THEN 'C3'
               WHEN txntype = {T('SEND_SME_DEPOSIT')} THEN 'C4' END AS cost_rule,
          CASE WHEN txntype = {T('SEND_BANK_PAYMENT')} AND isreversedflag = false THEN 'R1'
               WHEN txntype = {T('SEND_SME_DEPOSIT')} THEN 'R2'
               WHEN txntype = {T('SEND_SME_PAYROLL_DEPOSIT')} THEN 'R3'
               WHEN txntype = {T('SEND_SME_SUBSCRIPTION_PAYMENT')} AND isreversedflag = false THEN 'R4'
               WHEN txntype = {T('SEND_P2P')} THEN 'R5'
               WHEN txntype IN ({T('ATM_CASH_OUT')}, {T('ATM_CASH_IN')}, {T('ATM_CASH_OUT_REVERSAL')},
                                {T('ATM_CASH_IN_REVERSAL')}) THEN 'R6'
               WHEN txntype IN ({T('BILL_PAYMENT')}, {T('TOP_UP')}) THEN 'R7'
               WHEN txntype = {T('CREATE_VCN_FEES')} THEN 'R8'
               WHEN txntype = {T('SEND_REDEEM_SME_INADVANCE_DEPOSIT')} THEN 'R9' END AS revenue_rule
        FROM wallet_txns WHERE {BILLABLE}""",
    "reversal_exclusions": f"""
        SELECT id, txntype, isreversedflag, amount FROM wallet_txns
        WHERE {BILLABLE} AND txntype IN ({T('SEND_BANK_PAYMENT')}, {T('SEND_SME_SUBSCRIPTION_PAYMENT')})
          AND (isreversedflag IS NULL OR isreversedflag)""",
    "scheme_rate_match": """
        SELECT t.id, t.txntype, t.transactiondomain, f.amount AS fee_amount, f.vat AS fee_vat
        FROM wallet_txns t LEFT JOIN scheme_fees f
          ON t.txntype = f.transactiontype AND t.transactiondomain = f.transactiondomain""",
    "date_keys": """
        SELECT t.id, m.date_id::INT AS date_txn_modified_key, c.date_id::INT AS date_txn_created_key,
               k.date_id::INT AS date_txn_commit_key
        FROM wallet_txns t
        LEFT JOIN calendar_days m ON CAST(t.transaction_modifiedat_local AS DATE) = m.full_date
        LEFT JOIN calendar_days c ON CAST(t.transaction_createdat_local AS DATE) = c.full_date
        LEFT JOIN calendar_days k ON CAST(t.transaction_commitat_local AS DATE) = k.full_date""",
    "time_keys": f"""
        SELECT t.id, m.time_id::INT AS time_txn_modified_key, c.time_id::INT AS time_txn_created_key,
               k.time_id::INT AS time_txn_commit_key
        FROM wallet_txns t
        LEFT JOIN day_times m ON {_minute('t.transaction_modifiedat_local')} = m.full_time
        LEFT JOIN day_times c ON {_minute('t.transaction_createdat_local')} = c.full_time
        LEFT JOIN day_times k ON {_minute('t.transaction_commitat_local')} = k.full_time""",
    "current_wallet_lookup": """
        SELECT t.id, t.walletdetailsid, w.id AS wallet_key, w.walletnumber, w.profileid, w.partnerid
        FROM wallet_txns t LEFT JOIN wallet_versions w ON t.walletdetailsid = w.walletid AND w.currentflag = true""",
    "profile_lookup": """
        SELECT t.id, w.id AS wallet_key, p.id AS profile_key
        FROM wallet_txns t LEFT JOIN wallet_versions w ON t.walletdetailsid = w.walletid AND w.currentflag = true
        LEFT JOIN wallet_profiles p ON w.profileid = p.walletprofileid AND w.partnerid = p.partnerid""",
    "employee_at_time": """
        SELECT t.id, w.id AS wallet_key, e.id AS employee_key
        FROM wallet_txns t LEFT JOIN wallet_versions w ON t.walletdetailsid = w.walletid AND w.currentflag = true
        LEFT JOIN staff_members e ON w.walletnumber = e.employee_mobile
          AND t.transaction_createdat_local BETWEEN e.employee_createdat_local AND e.employee_deletedat_local""",
    "client_from_json": f"""
        SELECT t.id, {_CLIENT_REF} AS client_ref, c.id AS client_key
        FROM wallet_txns t LEFT JOIN client_accounts c ON {_CLIENT_REF} = c.clientid""",
    "bank_transfer_details": f"""
        SELECT t.id, t.txndetailsid, b.bankpaymentid, b.corepayfees, b.bank_fee, b.payout_discount, b.payout_vat
        FROM wallet_txns t LEFT JOIN ({BANK_ITEMS}) b ON t.txndetailsid = b.originaltransactionid
        WHERE t.txntype = {T('SEND_BANK_PAYMENT')}""",
    "effective_processing_rate": f"""
        SELECT t.id, t.transaction_createdat_local, p.entity, p.protocol, p.price
        FROM wallet_txns t LEFT JOIN processor_prices p ON t.txntype = p.transactiontype
          AND t.transaction_createdat_local BETWEEN p.createdat AND coalesce(p.endedat, {RUN_TS})
        WHERE t.txntype = {T('SEND_BANK_PAYMENT')}""",
    "payout_details": f"""
        SELECT t.id, t.transactionreference, l.employeefees AS employee_fees,
               {_dec('l.fees_aibyte_transform')} AS fees, l.employeefeesdiscount AS employee_discount,
               {_dec('l.transactionfeesdiscount_aibyte_transform')} AS transaction_discount,
               {_dec('l.employeefeesvat_aibyte_transform')} AS employee_vat,
               {_dec('l.transactionfeesvat_aibyte_transform')} AS transaction_vat
        FROM wallet_txns t LEFT JOIN disbursement_lines l ON t.transactionreference = l.wallettransactionreference
        WHERE t.txntype IN ({T('SEND_SME_DEPOSIT')}, {T('SEND_SME_PAYROLL_DEPOSIT')})""",
    "status_type_breakdown": f"""
        SELECT txntype, transactionstatus, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
               sum(amount) AS amount_total, coalesce({BILLABLE}, false) AS billable
        FROM wallet_txns GROUP BY txntype, transactionstatus""",
    "unpriced_transactions": f"""
        SELECT id, txntype, transactiondomain, count(*) AS source_rows FROM wallet_txns t
        WHERE {BILLABLE} AND txntype IN ({T('RECEIVE_P2P')}, {T('ATM_CASH_OUT')}, {T('ATM_CASH_IN')},
              {T('RECEIVE_AGENT_CASH_IN')}, {T('RECEIVE_DEPOSIT')}, {T('RECEIVE_EXPAYNET')}, {T('SEND_SME_DEPOSIT')})
          AND NOT EXISTS (SELECT 1 FROM scheme_fees f WHERE f.transactiontype = t.txntype
                          AND f.transactiondomain = t.transactiondomain)
        GROUP BY id, txntype, transactiondomain""",
    "wallet_resolution_gaps": """
        SELECT t.walletdetailsid,
               CASE WHEN NOT EXISTS (SELECT 1 FROM wallet_versions w WHERE w.walletid = t.walletdetailsid)
                    THEN 'unknown_wallet' ELSE 'no_current_version' END AS reason,
               count(*) AS transactions
        FROM wallet_txns t
        WHERE NOT EXISTS (SELECT 1 FROM wallet_versions w WHERE w.walletid = t.walletdetailsid AND w.currentflag)
        GROUP BY t.walletdetailsid""",
    "unmatched_disbursements": f"""
        SELECT 'orphan_line' AS side, l.wallettransactionreference AS reference, l.id AS line_id
        FROM disbursement_lines l
        WHERE NOT EXISTS (SELECT 1 FROM wallet_txns t WHERE t.transactionreference = l.wallettransactionreference)
        UNION ALL
        SELECT DISTINCT 'missing_line', t.transactionreference, NULL
        FROM wallet_txns t
        WHERE {BILLABLE} AND t.txntype IN ({T('SEND_SME_DEPOSIT')}, {T('SEND_SME_PAYROLL_DEPOSIT')})
          AND NOT EXISTS (SELECT 1 FROM disbursement_lines l WHERE l.wallettransactionreference = t.transactionreference)""",
    "changed_transactions": f"""
        SELECT id AS txn_key, count(*) AS versions, min(loaddate) AS first_loaddate, max(loaddate) AS last_loaddate,
               string_agg(DISTINCT transactionstatus, ',' ORDER BY transactionstatus) AS statuses
        FROM (SELECT DISTINCT {TXN_COLS} FROM wallet_txns) d GROUP BY id HAVING count(*) >= 2""",
    "load_batch_monitor": f"""
        SELECT loaddate, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
               count(*) FILTER (WHERE loaddate > transaction_createdat_local + INTERVAL 24 HOUR) AS late_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {TXN_COLS} FROM wallet_txns x
                           WHERE x.loaddate IS NOT DISTINCT FROM w.loaddate) d) AS repeat_rows
        FROM wallet_txns w GROUP BY loaddate""",
    "bank_payment_reconciliation": f"""
        SELECT i.bankpaymentid, count(*) AS items,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM wallet_txns t WHERE t.txntype = {T('SEND_BANK_PAYMENT')}
                                             AND t.txndetailsid = i.originaltransactionid)) AS matched_items,
               CAST(sum(i.corepayfees) AS DECIMAL(38,6)) AS corepay_total,
               CAST(sum({_dec('i.axisfees_aibyte_transform')}) AS DECIMAL(38,6)) AS bank_fee_total,
               coalesce(max(p.n), 0) AS payout_rows,
               CAST(coalesce(max(p.d), 0) * count(*) AS DECIMAL(38,6)) AS discount_charged
        FROM bank_transfers i LEFT JOIN (SELECT bankpaymentid, count(*) AS n, sum(coalesce(discount, 0)) AS d
                                         FROM bank_payouts GROUP BY bankpaymentid) p ON p.bankpaymentid = i.bankpaymentid
        GROUP BY i.bankpaymentid""",
}

_TOTALS = """CAST(sum(total_revenue_before_vat) AS DECIMAL(38,2)) AS revenue,
               CAST(sum(total_cost_before_vat) AS DECIMAL(38,2)) AS cost,
               CAST(sum(total_profit) AS DECIMAL(38,2)) AS profit"""
_COUNTS = "count(*) AS fact_rows, count(DISTINCT txn_key) AS transactions"

# Reports over two more views: ``fact`` as a full build stores it, and ``cost_ledger`` with its transactions' creation times.
REPORT_SQL: dict[str, str] = {
    "daily_profit": f"""
        SELECT date_txn_created_key, {_COUNTS},
               CAST(sum(total_cost_before_vat) AS DECIMAL(38,2)) AS cost_before_vat,
               CAST(sum(total_revenue_before_vat) AS DECIMAL(38,2)) AS revenue_before_vat,
               CAST(sum(total_cost_after_vat) AS DECIMAL(38,2)) AS cost_after_vat,
               CAST(sum(total_revenue_after_vat) AS DECIMAL(38,2)) AS revenue_after_vat,
               CAST(sum(total_profit) AS DECIMAL(38,2)) AS profit
        FROM fact GROUP BY date_txn_created_key""",
    "type_month_profit": f"""
        SELECT t.txntype, date_txn_created_key // 100 AS year_month, {_COUNTS}, {_TOTALS}
        FROM fact JOIN (SELECT DISTINCT id, txntype FROM wallet_txns) t ON t.id = txn_key GROUP BY ALL""",
    "client_profitability": f"""
        SELECT client_key, (SELECT clientname FROM client_accounts c WHERE c.id = client_key) AS clientname,
               count(DISTINCT txn_key) AS transactions, sum(amount) AS amount_total, {_TOTALS}
        FROM fact GROUP BY client_key""",
    "wallet_profitability": f"""
        SELECT wallet_key, count(DISTINCT txn_key) AS transactions, {_TOTALS},
               min(date_txn_created_key) AS first_date_key, max(date_txn_created_key) AS last_date_key
        FROM fact GROUP BY wallet_key""",
    "partner_profile_profit": f"""
        SELECT p.walletprofileid, p.partnerid, {_COUNTS}, {_TOTALS}
        FROM fact LEFT JOIN wallet_profiles p ON profile_key = p.id GROUP BY ALL""",
    "employee_transaction_profit": f"SELECT is_employee, {_COUNTS}, {_TOTALS} FROM fact GROUP BY is_employee",
    "hourly_activity": f"""
        SELECT time_txn_created_key // 10000 AS hour_of_day, {_COUNTS}, sum(amount) AS amount_total,
               CAST(sum(total_profit) AS DECIMAL(38,2)) AS profit
        FROM fact GROUP BY ALL""",
    "monthly_vat_summary": """
        SELECT date_txn_created_key // 100 AS year_month,
               CAST(sum(total_cost_after_vat) - sum(total_cost_before_vat) AS DECIMAL(38,2)) AS cost_vat,
               CAST(sum(total_revenue_after_vat) - sum(total_revenue_before_vat) AS DECIMAL(38,2)) AS revenue_vat,
               CAST(revenue_vat - cost_vat AS DECIMAL(38,2)) AS net_vat
        FROM fact GROUP BY ALL""",
    "profit_rollup": """
        SELECT level AS rollup_level, y AS calendar_year, m AS month_of_year, count(DISTINCT txn_key) AS transactions,
               CAST(sum(total_profit) AS DECIMAL(38,2)) AS profit
        FROM (SELECT 'month' AS level, date_txn_created_key // 10000 AS y, date_txn_created_key // 100 % 100 AS m, * FROM fact
              UNION ALL SELECT 'year', date_txn_created_key // 10000, NULL, * FROM fact
              UNION ALL SELECT 'all', NULL, NULL, * FROM fact)
        WHERE level = 'all' OR y IS NOT NULL GROUP BY ALL""",
    "running_daily_profit": """
        SELECT full_date, CAST(daily AS DECIMAL(38,2)) AS daily_profit,
               CAST(sum(daily) OVER (ORDER BY full_date) AS DECIMAL(38,2)) AS cumulative_profit
        FROM (SELECT full_date, sum(total_profit) AS daily FROM fact JOIN calendar_days ON date_id = date_txn_created_key
              GROUP BY full_date)""",
    "top_wallets_by_revenue": """
        SELECT row_number() OVER (ORDER BY revenue DESC, wallet_key) AS revenue_rank, *
        FROM (SELECT wallet_key, CAST(sum(total_revenue_before_vat) AS DECIMAL(38,2)) AS revenue,
                     CAST(sum(total_profit) AS DECIMAL(38,2)) AS profit, count(DISTINCT txn_key) AS transactions
              FROM fact WHERE wallet_key IS NOT NULL GROUP BY wallet_key)
        QUALIFY revenue_rank <= 100""",
    "cost_components_monthly": """
        SELECT rule_id, year(created) * 100 + month(created) AS year_month, count(*) AS ledger_rows,
               sum(meeza_processing_fees) AS meeza_processing_fees,
               sum(corepay_fees) AS corepay_fees,
               sum(employee_discount) AS employee_discount,
               sum(transaction_discount) AS transaction_discount,
               sum(discount) AS discount,
               sum(total_cost_before_vat) AS total_cost_before_vat,
               sum(total_cost_after_vat) AS total_cost_after_vat
        FROM cost_ledger GROUP BY ALL""",
    "pending_advice_exposure": f"""
        SELECT date_txn_created_key, count(DISTINCT txn_key) AS transactions, {_TOTALS}
        FROM fact
        WHERE txn_key IN (SELECT id FROM wallet_txns WHERE transactionstatus = 'TransactionStatus_PENDING_ADVICE')
        GROUP BY date_txn_created_key""",
}
