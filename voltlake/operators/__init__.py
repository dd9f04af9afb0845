"""Generic DataFrame operators, independent of the vehicle and station domain."""
