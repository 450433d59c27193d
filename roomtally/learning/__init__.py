"""Models fitted to the bookings: cancellation risk, price effects and demand patterns."""
