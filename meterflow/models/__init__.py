"""Load-forecasting models fitted across the whole fleet.

Linear models (ridge, lasso, elastic net, random-feature kernel) are fitted from sufficient statistics:
one distributed pass computes a Gram matrix per validation block, and every fold, penalty and final fit
is solved from those small matrices on the driver. Tree models use MLlib estimators.
"""
