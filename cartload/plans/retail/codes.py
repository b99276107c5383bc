"""Status and type codes used in the shop database."""

ORDER_PLACED = "1001"
ORDER_CANCELLED = "1003"
ORDER_FINISHED = "1004"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"
PAYMENT_SUCCEEDED = "1602"
REFUND_COMPLETE = "0705"
GOOD_RATING = "1201"
SERVICE_OFFER = "3104"
COUPON_REDEEMED = "2"

# Parent codes that identify each code group in the lookup table.
PAYMENT_TYPES = "11"
ACTIVITY_TYPES = "31"
COUPON_TYPES = "32"
COUPON_RANGES = "33"
