from vitalshift.cli import main

main()
