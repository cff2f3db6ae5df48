"""DataFrame operators shared by the plans. All return exact results even under heavy key skew."""
