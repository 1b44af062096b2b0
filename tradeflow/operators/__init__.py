"""The jobs, one module per area; each function maps a ``Tables`` snapshot to a DataFrame.

listings   list pages and lookups           reports   report views, payment status
kpis       dashboard figures, summaries     margins   profit margins and their summary
reorder    restocking advice                alerts    alert feed
quality    validation and rule checks       exports   CSV downloads
changes    change transforms                orders    order placement, receipts, key actions
audit      audit rows from differences      insights  aging, category sales, dead stock, stock value
"""
