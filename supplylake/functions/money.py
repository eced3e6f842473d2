"""Exact monetary expressions, with no rounding or currency conversion."""

# Revenue per sales line. A null discount is treated as zero; a null quantity or price yields null.
GROSS_REVENUE = "(qty * unit_price)"
NET_REVENUE = f"CAST(try_multiply({GROSS_REVENUE}, 1 - coalesce(discount_rate, 0)) AS DECIMAL(38, 6))"

# Cost per purchase order line, based on the quantity ordered rather than the quantity received.
TOTAL_COST = "CAST(qty_ordered * unit_cost AS DECIMAL(29, 3))"
