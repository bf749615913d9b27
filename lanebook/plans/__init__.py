"""Jobs and analyses for vehicle inspection records, built from the generic operators."""
